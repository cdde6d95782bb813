"""Resampling of a corpus towards the word and word-pair distribution of target texts.

Every word and every pair of neighbouring words is a feature; its bucket is the
CRC-32 of its text modulo the number of buckets.  A document's weight is how much
likelier its features are in the target than in the corpus, and documents are
drawn without replacement by weight plus Gumbel noise.

Hashing every feature's text would cost most of the time.  A head vocabulary is
sent to all tasks instead: the CRC of each frequent word, from which the CRC of a
pair is continued, and the buckets of frequent pairs.  Features outside it take
their CRC directly.  Both give the same buckets, so the totals are exact.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.llm.store import stored
from skytrace.llm.words import split_words, text_array, text_slices
from skytrace.session import new_run_dir

#: Words are runs of a-z, 0-9 and everything beyond ASCII; A-Z count as a-z.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32
                 for b in range(256))

#: What the head vocabulary holds at most: words, and words that frequent pairs are made of.
HEAD_WORDS, PAIRED_WORDS = 20_000, 1_000
#: A feature is frequent in a slice of texts if it is this share of the slice's features.
FREQUENT = 1 / 20_000


@cache
def _zeros_table(power: int) -> np.ndarray:
    """What 2**power zero bytes make of each byte of a CRC, as 4 x 256 values to be xor-ed."""
    values = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    if power:
        return _through(_zeros_table(power - 1), _through(_zeros_table(power - 1), values))
    none = zlib.crc32(b"\0")
    return np.array([[zlib.crc32(b"\0", v) ^ none for v in row] for row in values.tolist()], np.uint32)


def _through(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    return (table[0][crcs & 255] ^ table[1][crcs >> 8 & 255] ^ table[2][crcs >> 16 & 255] ^ table[3][crcs >> 24])


def continued_crc(before: np.ndarray, crcs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of joined texts: of the first its CRC, of the second its CRC and length in bytes."""
    before = before.copy()
    for power in range(int(lengths.max(initial=0)).bit_length()):
        which = np.flatnonzero(lengths >> power & 1)
        before[which] = _through(_zeros_table(power), before[which])
    return before ^ crcs


@dataclass(frozen=True)
class HeadVocabulary:
    """Frequent words with their CRCs, and the buckets of frequent pairs of the first of them (-1: none)."""

    words: list[str]
    crcs: np.ndarray
    pairs: np.ndarray

    @classmethod
    def of(cls, words: list[str], pairs: list[tuple[str, str]], buckets: int) -> HeadVocabulary:
        place = {w: k for k, w in enumerate(words[:PAIRED_WORDS])}
        table = np.full((len(place) + 1, len(place) + 1), -1, np.int32)
        for a, b in pairs:
            if a in place and b in place:
                table[place[a], place[b]] = zlib.crc32(f"{a} {b}".encode()) % buckets
        return cls(words, np.array([zlib.crc32(w.encode()) for w in words], np.uint32), table)


def feature_buckets(texts: pa.Array, head: HeadVocabulary, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(ends, words, pairs): where each text's words end, each word's bucket, and that of it with its next word.

    The last word of a text has no pair: -1.
    """
    codes, ends, words = split_words(texts, table=_LETTERS)
    if not len(codes):
        return ends, np.zeros(0, np.int64), np.zeros(0, np.int64)
    known = pc.index_in(pa.array(words, pa.string()), pa.array(head.words, pa.string()))
    known = known.fill_null(-1).to_numpy(zero_copy_only=False)
    crcs = np.zeros(len(words), np.uint32)
    crcs[known >= 0] = head.crcs[known[known >= 0]]
    for k in np.flatnonzero(known < 0).tolist():
        crcs[k] = zlib.crc32(words[k].encode())
    lengths = pc.binary_length(pa.array(words, pa.string())).to_numpy(zero_copy_only=False).astype(np.int64)
    one = np.ones(len(words), np.int64)
    spaced = continued_crc(crcs, np.full(len(words), zlib.crc32(b" "), np.uint32), one)

    last = len(head.pairs) - 1
    rank = np.where((known >= 0) & (known < last), known, last)
    a, b = codes[:-1], codes[1:]
    pairs = head.pairs[rank[a], rank[b]].astype(np.int64)
    tail = np.flatnonzero(pairs < 0)
    a, b = a[tail], b[tail]
    pairs[tail] = continued_crc(spaced[a], crcs[b], lengths[b]) % buckets
    pairs = np.append(pairs, -1)
    pairs[ends[ends > 0] - 1] = -1
    return ends, (crcs % buckets).astype(np.int64)[codes], pairs


def _texts(docs: DataFrame, text_col: str) -> DataFrame:
    return docs.select(F.col(text_col).cast("string").alias("text"))


def head_vocabulary(docs: DataFrame, buckets: int, text_col: str = "text") -> HeadVocabulary:
    """The words and pairs that any slice of the texts holds often, the most frequent first."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for _, texts in text_slices(text_array(batch.column(0))):
                codes, ends, words = split_words(texts, table=_LETTERS)
                least = max(2, len(codes) * FREQUENT)
                counts = np.bincount(codes, minlength=len(words))
                often = np.flatnonzero(counts >= least)
                found.update({(words[k], None): int(counts[k]) for k in often.tolist()})
                # Both words of a frequent pair are frequent.
                inside = np.ones(len(codes), bool)
                inside[ends[ends > 0] - 1] = False
                frequent = counts >= least
                at = np.flatnonzero(inside[:-1] & frequent[codes[:-1]] & frequent[codes[1:]])
                pairs, hits = np.unique(codes[at].astype(np.int64) << 32 | codes[at + 1], return_counts=True)
                keep = hits >= least
                found.update({(words[p >> 32], words[p & 0xFFFFFFFF]): h
                              for p, h in zip(pairs[keep].tolist(), hits[keep].tolist())})
        if found:
            yield pa.record_batch([pa.array([k[0] for k in found]), pa.array([k[1] for k in found], pa.string()),
                                   pa.array(found.values(), pa.int64())], names=["word", "next", "hits"])

    counts = (_texts(docs, text_col).mapInArrow(run, "word string, next string, hits long")
              .groupBy("word", "next").agg(F.sum("hits").alias("hits")))
    single = F.col("next").isNull()
    top = lambda rows, most: rows.orderBy(F.desc("hits"), "word", "next").limit(most)
    rows = top(counts.where(single), HEAD_WORDS).union(top(counts.where(~single), 10 * HEAD_WORDS)).collect()
    words = sorted((r for r in rows if r.next is None), key=lambda r: (-r.hits, r.word))
    return HeadVocabulary.of([r.word for r in words], [(r.word, r.next) for r in rows if r.next is not None], buckets)


def bucket_totals(docs: DataFrame, head: HeadVocabulary, buckets: int, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall in each bucket."""
    shared = docs.sparkSession.sparkContext.broadcast(head)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(buckets, np.int64)
        for batch in batches:
            for _, texts in text_slices(text_array(batch.column(0))):
                _, words, pairs = feature_buckets(texts, shared.value, buckets)
                totals += np.bincount(words, minlength=buckets) + np.bincount(pairs[pairs >= 0], minlength=buckets)
        used = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(used), pa.array(totals[used])], names=["bucket", "hits"])

    rows = (_texts(docs, text_col).mapInArrow(run, "bucket long, hits long")
            .groupBy("bucket").agg(F.sum("hits").alias("hits")).collect())
    out = np.zeros(buckets, np.int64)
    for r in rows:
        out[r.bucket] = r.hits
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, rounded down."""
    n, s_all, t_all = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log(float(t + 1) * float(s_all + n) / (float(s + 1) * float(t_all + n))))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def resample_towards(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = 10_000,
                     seed: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, n_features, weight, score, rank): every document, and its place among those drawn.

    ``weight`` is the mean gain of a document's features (see ``bucket_gains``),
    rounded down; ``score`` adds Gumbel noise from the seed and the id.  Of the
    documents with at least ``min_words`` words, ``percent`` hundredths are drawn, the highest
    scores first, ties to the smaller id; ``rank`` counts them from 1 and is
    NULL for all others.  A NULL text, an empty one and one without words have
    no features and weight 0.  Repeated rows take part one by one, with equal
    ids in any order; a NULL id counts as an empty one and comes first in ties.
    An empty table gives no rows; without target texts every bucket's target count is 0.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    head = head_vocabulary(docs, buckets, text_col)
    gains = bucket_gains(bucket_totals(docs, head, buckets, text_col), bucket_totals(target, head, buckets, text_col))
    shared = spark.sparkContext.broadcast((head, gains))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, gains = shared.value
        gains = np.append(gains, 0)
        for batch in batches:
            for at, texts in text_slices(text_array(batch.column(1))):
                ends, words, pairs = feature_buckets(texts, head, buckets)
                upto = np.concatenate([[0], np.cumsum(gains[words] + gains[pairs])])
                begins = np.concatenate([[0], ends[:-1]])
                n = ends - begins
                features = np.maximum(2 * n - 1, 0)
                weight = (upto[ends] - upto[begins]) // np.maximum(features, 1)
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), pa.array(n), pa.array(features),
                                       pa.array(weight)], names=["id", "n_words", "n_features", "weight"])

    chance = (F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit("")))
                                        .cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 4294967296
    weighed = (docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
               .mapInArrow(run, "id long, n_words long, n_features long, weight long")
               .withColumn("score", F.col("weight") + F.floor(-1000 * F.log(-F.log(chance)))))
    weighed = stored(weighed, f"{new_run_dir(spark, 'resampling')}/weighed")

    # Scores are whole numbers in a narrow range, so a small table says how many documents lie above each.
    able = F.col("n_words") >= min_words
    levels = weighed.where(able).groupBy("score").agg(F.count("*").alias("here"))
    above = F.sum("here").over(Window.orderBy(F.desc("score")))
    levels = (levels.select("score", (above - F.col("here")).alias("above"),
                            F.sum("here").over(Window.partitionBy(F.lit(0))).alias("all"))
              .withColumn("drawn", F.expr(f"{percent} * all div 100")).where("above < drawn"))
    placed = weighed.join(F.broadcast(levels), "score", "left")
    chosen = able & F.col("above").isNotNull()
    order = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("id"))
    columns = [F.col("id").alias(id_col), "n_features", "weight", "score"]
    drawn = placed.where(chosen).withColumn("rank", order)
    return (drawn.select(*columns, F.when(F.col("rank") <= F.col("drawn"), F.col("rank")).alias("rank"))
            .union(placed.where(~chosen).select(*columns, F.lit(None).cast("long").alias("rank"))))
