"""The language-model operators over the corpus tables.

Each function takes (spark, tables_dir), applies one operator to the whole
``documents``, ``pages`` or ``embeddings`` table and returns a row per document,
page, vector, piece or result.  ``tokenizer_dir`` holds the tokenizer files; by
default the environment variable TOKENIZER_DIR names it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytrace.llm.archives import read_archives, write_archives
from skytrace.llm.graph_search import nearest_vectors
from skytrace.llm.language import LanguageModel, label_languages, train_on
from skytrace.llm.main_text import extract_main_text
from skytrace.llm.mixing import mix_sources
from skytrace.llm.ngram_join import ngram_groups
from skytrace.llm.packing import pack_texts
from skytrace.llm.periodic_runs import repeated_runs
from skytrace.llm.personal_data import BASE_KINDS, scan_personal_data
from skytrace.llm.resampling import resample_towards
from skytrace.llm.secret_scan import scan_secrets, spans_text
from skytrace.llm.token_files import read_token_files, write_token_files
from skytrace.llm.vector_dedup import link_vectors
from skytrace.session import new_run_dir, table_path


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def token_ids(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token-id files, read them back, and give each document's place and checksum."""
    folder = new_run_dir(spark, "token-files")
    write_token_files(_table(spark, tables_dir, "documents"), folder,
                      tokenizer_file("byte_bpe_50k.json", tokenizer_dir), end_id=0)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages as web archives and list the records read back from them."""
    folder = new_run_dir(spark, "archives")
    write_archives(_table(spark, tables_dir, "pages"), folder)
    return read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their five-word shingles."""
    return ngram_groups(_table(spark, tables_dir, "documents"))


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return link_vectors(_table(spark, tables_dir, "embeddings"))


def held_out(id_col: Column) -> Column:
    """A fixed quarter of all documents, kept from training."""
    return F.crc32(id_col.cast("string").cast("binary")) % 4 == 2


def language_model(spark: SparkSession, tables_dir: str) -> LanguageModel:
    """The language model learned from the labelled documents that are not held out."""
    return train_on(_table(spark, tables_dir, "documents").where(~held_out(F.col("doc_id"))))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, predicted from its text alone."""
    texts = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return (label_languages(texts, language_model(spark, tables_dir))
            .select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score"))


def document_secrets(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Secrets in every document: counts of the known forms, a digest of their places, and all places."""
    found = scan_secrets(_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken", tokenizer_dir))
    return _span_report(found, "assign", "access", "hex")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts of the strict forms, a digest of their places, and all places."""
    return _span_report(scan_personal_data(_table(spark, tables_dir, "documents")), *BASE_KINDS)


def _span_report(found: DataFrame, *strict: str) -> DataFrame:
    """Per document the spans of each strict kind counted, a digest of their places, and the places of all spans."""
    counts = [F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in strict]
    known = F.filter("spans", lambda s: s["kind"].isin(*strict))
    return found.select("doc_id", *counts, F.sha2(spans_text(known).cast("binary"), 256).alias("base_sha256"),
                        spans_text(F.col("spans")).alias("spans"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return (extract_main_text(_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
            .withColumn("n_chars", F.length("text").cast("long")))


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest other embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, tables_dir, "embeddings")
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def packed_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into training sequences of at most 2048 tokens."""
    return pack_documents(_table(spark, tables_dir, "documents"), tokenizer_dir)


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The place of each piece of each document in the training sequences, with a checksum of its ids."""
    pieces = pack_texts(docs, tokenizer_file("word_bpe_49k.json", tokenizer_dir), end_id=1)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix with fixed weights per source takes."""
    return mix_sources(_table(spark, tables_dir, "documents"))


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many runs of repeated words it has, the one with most periods, and digests.

    ``runs_sha256`` covers every run as a line ``start,length,period``;
    ``collapsed_sha256`` the text without the repetitions.  Of runs with equally
    many periods the first counts.
    """
    most = F.reduce("runs", F.element_at("runs", 1), lambda best, run: F.when(
        run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (repeated_runs(docs)
            .withColumn("most", F.when(F.size("runs") > 0, most))
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), "most.start", "most.length", "most.period",
                    F.expr("1000 * most.length div most.period").alias("exponent_milli"),
                    F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
                    F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256")))


def target_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn to resemble the benchmark's texts; the others have no rank."""
    return resample_towards(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"))
