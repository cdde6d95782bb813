"""Token-id files: frequency-ranked ids in byte-aligned variable-length coding.

A file holds the documents of one range of ids, in order, as blocks.  Each
block ranks its token ids by frequency and writes ranks with as few whole
bytes as they need; two bits per id, four ids to a control byte, say how many,
and stand apart from the data bytes.  So a block decodes without branches: a
table of 256 rows gives the lengths and positions of four ids at a time.

Layout, all integers little-endian: blocks, a JSON index of the blocks, the
index's length (8 bytes), ``TOKENS01``.  A block: rank table (u4), control
bytes, data bytes, token counts of its documents (u4), their ids (i8).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skytrace.llm.store import create, open_at, spread
from skytrace.llm.tokens import SLICE_BYTES, text_encoder, id_bytes, with_end
from skytrace.llm.words import text_array, text_slices

MAGIC = b"TOKENS01"

_LENGTHS = (np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1
_PLACES = np.cumsum(_LENGTHS, axis=1) - _LENGTHS


def encode_numbers(values: np.ndarray) -> tuple[bytes, bytes]:
    """(control bytes, data bytes) of unsigned 32-bit numbers; small ones take one byte."""
    padded = np.zeros(-(-len(values) // 4) * 4, "<u4")
    padded[: len(values)] = values
    extra = (padded > 0xFF).astype(np.uint8) + (padded > 0xFFFF) + (padded > 0xFFFFFF)
    control = (extra.reshape(-1, 4) << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1, dtype=np.uint8)
    data = padded.view(np.uint8).reshape(-1, 4)[np.arange(4) <= extra[:, None]]
    return control.tobytes(), data.tobytes()


def decode_numbers(control: bytes, data: bytes, count: int) -> np.ndarray:
    """The first ``count`` numbers that ``encode_numbers`` wrote."""
    codes = np.frombuffer(control, np.uint8)
    lengths = _LENGTHS[codes]
    groups = lengths.sum(axis=1)
    at = ((np.cumsum(groups) - groups)[:, None] + _PLACES[codes]).ravel()[:count]
    lengths = lengths.ravel()[:count]
    read = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = read[at].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(lengths > k)
        values[longer] |= read[at[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return values


def pack_block(ids: np.ndarray, lengths: np.ndarray, docs: np.ndarray) -> tuple[bytes, list[int]]:
    """A block's bytes and the sizes of its parts."""
    counts = np.bincount(ids)  # as long as the vocabulary
    known = np.flatnonzero(counts)
    known = known[np.argsort(-counts[known], kind="stable")]
    ranks = np.zeros(len(counts), np.uint32)
    ranks[known] = np.arange(len(known))
    parts = [known.astype("<u4").tobytes(), *encode_numbers(ranks[ids]),
             lengths.astype("<u4").tobytes(), docs.astype("<i8").tobytes()]
    return b"".join(parts), [len(p) for p in parts]


def unpack_block(block: bytes, sizes: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ids, token counts, document ids) of a block."""
    ends = np.cumsum(sizes).tolist()
    table, control, data, lengths, docs = (block[e - s: e] for s, e in zip(sizes, ends))
    lengths = np.frombuffer(lengths, "<u4").astype(np.int64)
    ranks = decode_numbers(control, data, int(lengths.sum()))
    return np.frombuffer(table, "<u4")[ranks], lengths, np.frombuffer(docs, "<i8")


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Write every text's ids, ``end_id`` after each, in ascending order of ``id_col``.

    Returns the manifest, one row per file: path, part (the files' order),
    tokens and documents.  It is stored in ``folder`` and names the files that
    count.  A NULL text is empty and has only ``end_id``; rows with a NULL id
    are left out, since nothing could find them again; rows that share an id
    are all written, next to each other.  Other columns are ignored.  An empty
    table gives an empty manifest.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = out = None
        index, tokens, rows, at = [], 0, 0, 0
        for batch in batches:
            for first, texts in text_slices(text_array(batch.column(1)), SLICE_BYTES):
                if out is None:
                    encoder, (path, out) = text_encoder(tokenizer), create(folder, ".tokens")
                ids, lengths = with_end(*encoder.encode(texts), end_id)
                block, sizes = pack_block(ids, lengths, batch.column(0).slice(first, len(texts)).to_numpy())
                out.write(block)
                index.append({"at": at, "sizes": sizes})
                at, tokens, rows = at + len(block), tokens + len(ids), rows + len(texts)
        if out is not None:
            tail = json.dumps(index).encode()
            out.write(tail + len(tail).to_bytes(8, "little") + MAGIC)
            out.close()
            yield pa.record_batch([[path], pa.array([TaskContext.get().partitionId()], pa.int32()), [tokens], [rows]],
                                  names=["path", "part", "tokens", "documents"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    manifest = f"{folder}/manifest"
    (rows.where("id is not null").repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(run, "path string, part int, tokens long, documents long").write.parquet(manifest))
    return docs.sparkSession.read.parquet(manifest)


def read_token_files(spark: SparkSession, folder: str, id_col: str = "doc_id") -> DataFrame:
    """(id_col, start, n_tokens, ids): each document of the files named by the folder's manifest.

    ``start`` counts the ids of all documents before it; ``ids`` is binary,
    little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with open_at(path) as file:
                    end = file.size() - 16
                    size, magic = int.from_bytes(file.read_at(8, end), "little"), file.read_at(8, end + 8)
                    if magic != MAGIC:
                        raise ValueError(f"{path} is not a complete token file")
                    for block in json.loads(file.read_at(size, end - size)):
                        ids, lengths, docs = unpack_block(file.read_at(sum(block["sizes"]), block["at"]), block["sizes"])
                        ends = np.cumsum(lengths)
                        yield pa.record_batch([pa.array(docs), pa.array(start + ends - lengths), pa.array(lengths),
                                               id_bytes(ids, lengths)], names=[id_col, "start", "n_tokens", "ids"])
                        start += len(ids)

    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = (spark.read.parquet(f"{folder}/manifest")
             .select("path", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("start")))
    return spread(files).mapInArrow(run, f"`{id_col}` long, start long, n_tokens long, ids binary")
