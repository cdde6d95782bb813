"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes (spark, documents, tables_dir)
and returns what is left of the documents, with the same columns; the last
returns the packed pieces.  The first also numbers the rows: document ids may
repeat or be NULL, so later steps tell rows apart by ``_row_id``, which replaces a
column of that name; all other columns stay as they are.  ``run`` applies them to
the ``documents`` table and stores each step's result for the next, so a lost
executor repeats one step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.language import UNKNOWN, label_languages, train_on
from skytrace.llm.mixing import mix_sources, take_mix
from skytrace.llm.ngram_join import ngram_groups
from skytrace.llm.queries import held_out, pack_documents, tokenizer_file
from skytrace.llm.secret_scan import redact_secrets
from skytrace.session import new_run_dir, table_path

ROW = "_row_id"

#: From this probability on a text counts as random. Short texts with an access key in them stay below 0.7.
CERTAIN = 0.8


def known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents written in a language, each with a unique ``_row_id``; those without a letter and random strings go."""
    labelled = docs.where(~F.coalesce(held_out(F.col("doc_id")), F.lit(False)))
    docs = docs.withColumn(ROW, F.monotonically_increasing_id())
    if labelled.where("lang is not null and length(text) > 0").isEmpty():
        return docs.where(F.col("text").rlike(r"\p{L}"))
    model = train_on(labelled, gibberish=True)
    judged = label_languages(docs, model, lang_col="_language", score_col="_language_score")
    random = (F.col("_language") == UNKNOWN) & ((F.col("_language_score") == 0) | (F.col("_language_score") > CERTAIN))
    return judged.where(~random).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near-duplicate documents, one row with the smallest id; NULL comes last."""
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW))[ROW]
    kept = (ngram_groups(docs, id_col=ROW).join(docs.select(ROW, "doc_id"), ROW)
            .groupBy("component_id").agg(first.alias(ROW)))
    return docs.join(kept, ROW, "left_semi").select(docs.columns)


def without_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document, with a mark in place of each secret."""
    return _counted(redact_secrets(docs, tokenizer_file("byte_bpe_50k.tiktoken")))


def mixed_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents that the mix of sources takes, as often as it takes them."""
    return _counted(take_mix(docs, mix_sources(docs, id_col=ROW), id_col=ROW))


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs)


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_group", one_of_each_group),
    ("without_secrets", without_secrets),
    ("mixed_sources", mixed_sources),
    ("packed", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    folder = new_run_dir(spark, "pipeline")
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
