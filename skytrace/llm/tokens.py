"""Fast tokenization of text columns with a tokenizer file.

Splitting and normalizing text costs a tokenizer far more than the merges, and
a corpus repeats its words.  Tokenizers whose pieces never reach across a space
(byte-level ones and those that drop white space) give a word the same ids
wherever it stands, so each distinct word is encoded once.  Many words go to the
tokenizer as one text, parted by a mark that it gives an id of its own.  Words of
plain letters and punctuation go straight to the tokenizer's model, which spares
them the search for their parts.
"""

from __future__ import annotations

import gc
import os
import re
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skytrace.llm.words import text_slices

#: Text that a task handles at once, and how much of it is encoded at once: the more, the more of its words repeat.
SLICE_BYTES, ENCODED_BYTES = 8_000_000, 4_000_000

#: Words whose ids a process keeps for the tasks that it runs later, and how many go to the tokenizer as one text.
MOST_KNOWN, TOGETHER = 200_000, 2_000

#: Marks to part words with, and words that try them out.
_MARKS = ("\n", " \x01 ")
_PROBES = [" a", "b", " !", "'s", " 12", "é", " don't", "...", " (x)", "7"]

#: Characters that every tokenizer in use splits alike: runs of letters, of punctuation, and single line ends.
_LETTERS, _POINTS = "A-Za-zÀ-ÖØ-öø-ÿ", ".,;:!?"
_PLAIN = f"^ ?[{_LETTERS}{_POINTS}]+(?:\n[{_LETTERS}{_POINTS}]+)*$"
_PARTS = re.compile(f" ?[{_LETTERS}]+| ?[{_POINTS}]+|\n")
_PLAIN_PROBES = [" The", "the", "end.", " end.\nThen,", " a,b;c", "...", " !?", "x\ny", " Straße", "ÀÖØöøÿ", " É.\nÇa:",
                 *(f" {chr(c)}{chr(c)}z" for c in [*range(65, 91), *range(97, 123), *range(192, 256)] if c not in (215, 247))]


@cache
def text_encoder(path: str) -> TextEncoder:
    """The encoder of a tokenizer file, one per process."""
    return TextEncoder(path)


class TextEncoder:
    """Encodes whole texts as the tokenizer does, without adding special tokens."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._model = self._tokenizer.model
        self._mark = next((m for m in _MARKS if self._parts(m)), None)
        self._forms = self._plain_forms()
        self._words = pa.array([], pa.string())
        self._ids, self._ends = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _plain(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, np.uint32) for e in self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _parts(self, mark: str) -> bool:
        """Whether words parted by ``mark`` get the ids that they have alone, and the mark one of its own."""
        alone = self._plain(_PROBES)
        between = self._plain([mark])[0]
        wanted = np.concatenate([np.append(ids, between) for ids in alone])[:-1]
        return len(between) == 1 and np.array_equal(self._plain([mark.join(_PROBES)])[0], wanted)

    def _plain_forms(self) -> dict[int, str] | None:
        """What the model gets for each plain character, or None if plain words then get other ids than they should."""
        normalizer, splitter = self._tokenizer.normalizer, self._tokenizer.pre_tokenizer
        if splitter is None or any(re.search(_PLAIN, t.content) for t in self._tokenizer.get_added_tokens_decoder().values()):
            return None
        forms = {}
        for char in " \n" + _POINTS + "".join(c for c in map(chr, range(65, 256)) if re.match(f"[{_LETTERS}]", c)):
            normal = normalizer.normalize_str(char) if normalizer else char
            forms[ord(char)] = "".join(part for part, _ in splitter.pre_tokenize_str(normal))
        ids, lengths = self._encode_plain(_PLAIN_PROBES, forms)
        wanted, sizes = self._encode(_PLAIN_PROBES)
        return forms if np.array_equal(ids, wanted) and np.array_equal(lengths, sizes) else None

    def _encode_plain(self, words: list[str], forms: dict[int, str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths) of plain words; each distinct part of them is encoded once."""
        known: dict[str, list[int]] = {}
        ids, ends = [], []
        collecting = gc.isenabled()
        gc.disable()  # nothing here refers to itself, and looking for such garbage takes a tenth of the time
        try:
            for word in words:
                for part in _PARTS.findall(word):
                    found = known.get(part)
                    if found is None:
                        form = part.translate(forms)
                        found = known[part] = [t.id for t in self._model.tokenize(form)] if form else []
                    ids += found
                ends.append(len(ids))
        finally:
            if collecting:
                gc.enable()
        return np.array(ids, np.uint32), np.diff(np.array(ends, np.int64), prepend=0)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths) of texts, each encoded on its own."""
        found = [ids for k in range(0, len(texts), 10_000) for ids in self._plain(texts[k: k + 10_000])]
        return np.concatenate([np.zeros(0, np.uint32), *found]), np.array([len(f) for f in found], np.int64)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths) of words without white space but for a space at the front and single line ends inside."""
        if self._forms is None:
            return self._encode_marked(words)
        plain = pc.match_substring_regex(words, _PLAIN)
        (a, n), (b, m) = (self._encode_plain(words.filter(plain).to_pylist(), self._forms),
                          self._encode_marked(words.filter(pc.invert(plain))))
        order = np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable")
        lengths, begins = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        lengths[order] = np.concatenate([n, m])
        begins[order] = np.cumsum(lengths[order]) - lengths[order]
        return _taken(np.concatenate([a, b]), begins, lengths), lengths

    def _encode_marked(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for words of any characters, many of which go to the tokenizer as one text."""
        if self._mark is None or not len(words):
            return self._encode(words.to_pylist())
        mark = self._plain([self._mark])[0][0]
        inside = pc.count_substring(words, self._mark.strip(" ")).to_numpy(zero_copy_only=False)
        words = words.to_pylist()
        parts = [slice(k, k + TOGETHER) for k in range(0, len(words), TOGETHER)]
        ids, lengths = [], []
        for part, found in zip(parts, self._plain([self._mark.join(words[p]) for p in parts])):
            marks, upto = np.flatnonzero(found == mark), np.cumsum(inside[part] + 1)
            if len(marks) == upto[-1] - 1:
                cuts = marks[upto[:-1] - 1]
                ids.append(np.delete(found, cuts))
                lengths.append(np.diff(np.concatenate([[-1], cuts, [len(found)]])) - 1)
            else:
                found, sizes = self._encode(words[part])
                ids.append(found)
                lengths.append(sizes)
        return np.concatenate(ids), np.concatenate(lengths)

    def _pieces(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(pool, begins, sizes): where each distinct word's ids lie in a pool of ids."""
        place = pc.index_in(pieces, self._words)
        new = pieces.filter(place.is_null())
        lines = pc.replace_substring_regex(new, r"([^\s\pZ\pC])\n([^\s\pZ\pC])", r"\1\2")
        spaced = pc.match_substring_regex(new, r"^[\s\pZ\pC]")
        odd = pc.or_(pc.match_substring_regex(lines, r"(?s).[\s\pZ\pC]"), pc.and_not(spaced, pc.starts_with(new, " ")))
        words, others = new.filter(pc.invert(odd)), new.filter(odd)
        (a, n), (b, m) = self._encode_words(words), self._encode(others.to_pylist())
        if len(self._words) < MOST_KNOWN:
            self._words = pa.concat_arrays([self._words, words])
            self._ids = np.concatenate([self._ids, a])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(n)])
            kept, a, n = len(words), a[:0], n[:0]
        else:
            kept = 0
        pool = np.concatenate([self._ids, a, b])
        ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(np.concatenate([n, m]))])
        at = place.fill_null(-1).to_numpy(zero_copy_only=False).astype(np.int64)
        known = len(self._words)
        first = known - kept if kept else known
        fresh, is_odd = np.flatnonzero(at < 0), odd.to_numpy(zero_copy_only=False)
        at[fresh[~is_odd]] = first + np.arange(len(words))
        at[fresh[is_odd]] = len(ends) - 1 - len(others) + np.arange(len(others))
        return pool, ends[at], ends[at + 1] - ends[at]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids, lengths): the ids of all texts one after the other, and how many each has."""
        found = [self._encode_slice(part) for _, part in text_slices(texts, ENCODED_BYTES)]
        return (np.concatenate([np.zeros(0, np.uint32), *(ids for ids, _ in found)]),
                np.concatenate([np.zeros(0, np.int64), *(lengths for _, lengths in found)]))

    def _encode_slice(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        parts = pc.split_pattern(texts, " ")
        coded = parts.flatten().dictionary_encode()
        codes = coded.indices.to_numpy(zero_copy_only=False).astype(np.int64)
        words = coded.dictionary
        counts = pc.list_value_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        starts = np.cumsum(counts) - counts

        # A word after the first carries the space before it.
        keys = codes * 2 + 1
        keys[starts] -= 1
        used = np.zeros(2 * len(words), bool)
        used[keys] = True
        kinds = np.flatnonzero(used)
        before = pa.array(["", " "]).take(pa.array(kinds & 1))
        pool, begins, sizes = self._pieces(pc.binary_join_element_wise(before, words.take(pa.array(kinds >> 1)), ""))
        place = np.zeros(2 * len(words), np.int64)
        place[kinds] = np.arange(len(kinds))
        place = place[keys]
        begins, lengths = begins[place], sizes[place]

        # Longer runs of white space are merged across the spaces: such texts are encoded whole.
        space = lambda pattern: pc.match_substring_regex(words, pattern).to_numpy(zero_copy_only=False)
        joined = space(r"^(?:$|[\s\pZ\pC])")[codes] & np.roll(space(r"(?:^|[\s\pZ\pC])$")[codes], 1)
        joined[starts] = False
        whole = np.unique(np.searchsorted(starts, np.flatnonzero(joined), side="right") - 1)
        if len(whole):
            ids, sizes = self._encode(texts.take(pa.array(whole)).to_pylist())
            inside = np.repeat(np.isin(np.arange(len(texts)), whole), counts)
            lengths[inside] = 0
            begins[starts[whole]], lengths[starts[whole]] = len(pool) + np.cumsum(sizes) - sizes, sizes
            pool = np.concatenate([pool, ids])
        return _taken(pool, begins, lengths), np.add.reduceat(lengths, starts)


def _taken(pool: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The runs of ``pool`` that begin and are as long as said, one after the other."""
    ends = np.cumsum(lengths)
    return pool[np.arange(lengths.sum()) + np.repeat(begins - ends + lengths, lengths)]


def with_end(ids: np.ndarray, lengths: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """The same texts with ``end_id`` after each."""
    return np.insert(ids, np.cumsum(lengths), end_id).astype(np.uint32), lengths + 1


def id_bytes(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Each text's ids as little-endian unsigned 32-bit integers."""
    ends = np.concatenate([[0], np.cumsum(lengths)]) * 4
    return pa.Array.from_buffers(pa.large_binary(), len(lengths),
                                 [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(ids.astype("<u4"))]
                                 ).cast(pa.binary())
