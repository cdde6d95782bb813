"""Vectorised word handling for columns of text inside Spark tasks.

Words are runs of characters other than space and the ASCII controls tab to
carriage return.  A batch of texts is split once in Arrow, and every distinct
word of the batch is looked at once; the rest is integer arithmetic in numpy.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

#: Bytes of text that are split at once; bounds a task's memory, not its results.
SLICE_BYTES = 6_000_000

_SPACES = bytes(32 if 9 <= b <= 13 else b for b in range(256))
_SPACES_LOWER = bytes(b + 32 if 65 <= b <= 90 else _SPACES[b] for b in range(256))


def text_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    """The column as one string array in which a missing text is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return pc.fill_null(column.cast(pa.string()), "")


def text_slices(texts: pa.Array, most: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """(first row, texts) pieces of at most ``most`` bytes; a longer single text is its own piece.

    Workers serve many tasks, so memory that a batch no longer needs goes back at its end.
    """
    sizes = pc.binary_length(texts).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    at = 0
    while at < len(texts):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield at, texts.slice(at, to - at)
        at = to
    pa.default_memory_pool().release_unused()


def _translated(texts: pa.Array, table: bytes) -> pa.Array:
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return texts
    # A slice shares its batch's buffer, of which only its own bytes are copied.
    offsets = np.frombuffer(offsets, np.int32)[texts.offset: texts.offset + len(texts) + 1]
    own = data.slice(offsets[0], offsets[-1] - offsets[0]).to_pybytes().translate(table)
    return pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(offsets - offsets[0]), pa.py_buffer(own)])


def split_words(texts: pa.Array, lower: bool = False, table: bytes | None = None) -> tuple[np.ndarray, np.ndarray, list[str]]:
    """(codes, ends, words): each word's index in ``words``, and where each text's words end.

    ``lower`` turns A to Z into a to z first.  ``table`` says what each byte becomes instead; spaces part words.
    """
    parts = pc.split_pattern(_translated(texts, table or (_SPACES_LOWER if lower else _SPACES)), " ")
    coded = parts.flatten().dictionary_encode()
    codes = coded.indices.to_numpy(zero_copy_only=False)
    words = coded.dictionary.to_pylist()
    ends = np.cumsum(pc.list_value_length(parts).to_numpy(zero_copy_only=False), dtype=np.int64)
    if "" in words:
        real = codes != words.index("")
        ends = np.concatenate([[0], np.cumsum(real)])[ends]
        codes = codes[real]
    return codes, ends, words


def shingle_sets(texts: pa.Array, n: int = 5) -> Iterator[np.ndarray]:
    """Per text, its distinct word ``n``-grams as sorted 64-bit hashes.

    A text of 1 to n - 1 words has one element, its whole word sequence; a
    text without words has none.
    """
    codes, ends, words = split_words(texts, lower=True)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64, len(words))[codes]
    with np.errstate(over="ignore"):
        grams = hashes[: max(0, len(hashes) - n + 1)].copy()
        for k in range(1, n):
            grams = _mixed(grams) + hashes[k: k + len(grams)]
        grams = _mixed(grams)
    at = 0
    for end in ends:
        if end - at >= n:
            found = np.sort(grams[at: end - n + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif end > at:
            yield np.array([xxhash.xxh3_64_intdigest(hashes[at:end].tobytes())], np.uint64)
        else:
            yield np.zeros(0, np.uint64)
        at = end


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))
