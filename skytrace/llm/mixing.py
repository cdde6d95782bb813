"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix consists of blocks of equally many words, which go to the sources with the
highest quotients target / (blocks + 1/2); one block of each source is cut or
filled up, so that the smallest source gets its part too.  A source divides its
blocks among its shards by size in the same way.  A shard lays its documents in a
seeded order and takes its blocks one after the other from a seeded one,
starting over at the end, so that all but two documents of a shard are taken whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytrace.session import new_run_dir

WORD = r"[^\x20\x09-\x0D]+"
_WORD = re.compile(WORD)


def apportion(weights: np.ndarray, seats: int) -> np.ndarray:
    """Integer quotas that sum to ``seats``, by highest quotients weight / (quota + 1/2); ties to the first."""
    weights = np.asarray(weights, float)
    if seats <= 0 or weights.sum() <= 0:
        return np.zeros(len(weights), np.int64)
    # The quotients above some level are as many as the seats: halve the range of levels until it is found.
    at = lambda rate: np.floor(weights * rate + 0.5).astype(np.int64)
    low, high = 0.0, 2 * (seats + len(weights)) / weights.sum()
    while low < (middle := (low + high) / 2) < high:
        low, high = (middle, high) if at(middle).sum() <= seats else (low, middle)
    quotas = at(low)
    # What is left are equal quotients.
    waiting = np.divide(quotas + 0.5, weights, out=np.full(len(weights), np.inf), where=weights > 0)
    quotas[np.argsort(waiting, kind="stable")[: seats - quotas.sum()]] += 1
    return quotas


def block_quotas(weights: np.ndarray, words: int, block: int) -> np.ndarray:
    """Word quotas that sum to ``words``: whole blocks by :func:`apportion`, and what is below one to the heaviest part."""
    weights = np.asarray(weights, float)
    quotas = apportion(weights, words // block) * block
    if len(weights):
        quotas[np.argmax(weights)] += words - quotas.sum()
    return quotas


def source_targets(sizes: np.ndarray, weights: np.ndarray, total: float, most: float) -> np.ndarray:
    """Shares of ``total`` by weight, none above ``most`` times its size; the excess goes to the others by weight."""
    sizes, weights = np.asarray(sizes, float), np.asarray(weights, float)
    targets, free = np.zeros(len(sizes)), sizes > 0
    left = float(total)
    while free.any():
        share = np.where(free, weights, 0) / weights[free].sum() * left
        over = free & (share > most * sizes)
        if not over.any():
            return np.where(free, share, targets)
        targets[over] = most * sizes[over]
        left -= targets[over].sum()
        free &= ~over
    return targets


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), share: float = 1.0, most: int = 3,
                block_words: int = 256, shard_documents: int = 500, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """(id_col, size, source_size, target, taken, first_word, part_words, rounds): what the mix takes of each document.

    ``size`` counts the text's words, runs of characters other than space and
    tab to carriage return; NULL has none.  Sources by code point, NULL last,
    take ``weights`` in turn and share ``share`` of all words; none gets more
    than ``most`` times its own.  A shard's seeded place is a multiple of
    ``block_words``.  ``taken`` is ``rounds`` times the whole
    document and ``part_words`` more from word ``first_word`` on (wrapping at
    its end).  The same input and seed give the same mix.  Rows that share an
    id and size are taken one after the other; documents without words take
    nothing; an empty table gives no rows; other columns are ignored.

    One row per source goes through the driver.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "mixing")
    docs.select(F.col(id_col).cast("long").alias("id"), F.col(source_col).cast("string").alias("source"),
                F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0))
                .cast("long").alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    sources = sizes.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("documents")).toPandas()
    sources = sources.sort_values("source", key=lambda s: s.map(lambda x: (x is None, (x or "").encode("utf-32-be"))))
    turn = np.resize(np.array(weights, float), len(sources))
    sources["target"] = source_targets(sources["size"], turn, share * sources["size"].sum(), most)
    # Blocks go to the highest quotients; then each source's last block is cut or filled up to its target.
    blocks = apportion(sources["target"], round(sources["target"].sum() / block_words))
    rest = np.round(sources["target"] - blocks * block_words).astype(np.int64)
    sources["quota"] = blocks * block_words + rest
    sources["shards"] = -(-sources["documents"] // shard_documents)
    plan = spark.createDataFrame(
        [(s, int(z), float(t), int(q), int(n)) for s, z, _, t, q, n in sources.itertuples(index=False)],
        "source string, source_size long, target double, source_quota long, shards long")

    same = F.col("d.source").eqNullSafe(F.col("p.source"))
    rows = (sizes.alias("d").join(F.broadcast(plan).alias("p"), same)
            .select("id", "d.source", "size", "source_size", "target", "source_quota",
                    F.pmod(F.xxhash64("id", F.lit(seed)), F.col("shards")).alias("shard")))

    def quotas(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        shards["quota"] = block_quotas(shards["words"], int(shards["source_quota"].iloc[0]), block_words)
        return shards[["source", "shard", "words", "quota"]]

    shards = (rows.groupBy("source", "shard").agg(F.sum("size").alias("words"), F.first("source_quota").alias("source_quota"))
              .groupBy("source").applyInPandas(quotas, "source string, shard long, words long, quota long"))
    order = (Window.partitionBy("source", "shard").orderBy(F.xxhash64("id", F.lit(seed + 1)), "id", "size")
             .rowsBetween(Window.unboundedPreceding, -1))
    rows = rows.withColumn("at", F.coalesce(F.sum("size").over(order), F.lit(0))).alias("r").join(
        shards.alias("s"), F.col("r.source").eqNullSafe(F.col("s.source")) & (F.col("r.shard") == F.col("s.shard")))

    # A run of ``part`` words from word ``begin`` of the shard, which may go on at the shard's start.
    words = F.greatest("words", F.lit(1))
    taken = F.least("quota", F.col("words") * most)
    begin = F.pmod(F.xxhash64("r.source", "r.shard", F.lit(seed)), F.ceil(words / block_words)) * block_words
    rows = (rows.select("id", "size", "source_size", "target", "words", "at", begin.alias("begin"),
                        F.floor(taken / words).alias("rounds"), (taken % words).alias("part"))
            .withColumn("end", F.col("begin") + F.col("part")))
    overlap = lambda lo, hi: F.greatest(F.lit(0), F.least(F.col("at") + F.col("size"), hi) - F.greatest("at", lo))
    ahead = overlap(F.col("begin"), F.col("end"))
    again = overlap(F.lit(0), F.col("end") - F.col("words"))
    return (rows.withColumn("ahead", ahead).withColumn("part_words", F.col("ahead") + again)
            .select(F.col("id").alias(id_col), "size", "source_size", "target",
                    (F.col("rounds") * F.col("size") + F.col("part_words")).alias("taken"),
                    F.when(F.col("ahead") > 0, F.greatest(F.lit(0), F.col("begin") - F.col("at")))
                    .otherwise(0).alias("first_word"), "part_words", "rounds"))


def take_words(text: str, first: int, count: int) -> str:
    """``count`` words of a text from word ``first`` on, with the white space between them; past the end it starts over."""
    places = [m.span() for m in _WORD.finditer(text)]
    part = lambda a, b: text[places[a][0]: places[b - 1][1]] if b > a else ""
    ahead = part(first, min(first + count, len(places)))
    again = part(0, first + count - len(places))
    return "\n".join(x for x in (ahead, again) if x)


def take_mix(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The mixed rows of ``docs``: each document once per round, then the part of it that the mix takes besides.

    ``mix`` is the result of ``mix_sources`` for the same rows.  The columns
    stay, whatever their names; ids repeat where a document is taken more than once.
    """
    names = docs.columns
    fields = [f"{'_' * max(map(len, names))}{c}" for c in ("first_word", "part_words", "rounds")]  # longer than any column's name
    mix = mix.where("taken > 0").select(id_col, *(F.col(c.lstrip("_")).alias(c) for c in fields))
    rows = docs.join(mix, id_col).select(*(F.col(f"`{c}`") for c in names), *fields)
    place, width = names.index(text_col), len(names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, part, rounds = (batch.column(width + k).to_numpy() for k in range(3))
            times = rounds + (part > 0)
            chosen = np.repeat(np.arange(batch.num_rows), times)
            out = batch.take(pa.array(chosen))
            texts = out.column(place).to_pylist()
            for row, at in zip(np.flatnonzero(part > 0), (np.cumsum(times) - 1)[part > 0]):
                texts[at] = take_words(texts[at], int(first[row]), int(part[row]))
            columns = out.columns[:width]
            columns[place] = pa.array(texts, pa.string())
            yield pa.record_batch(columns, names=names)

    return rows.mapInArrow(run, docs.schema)
