"""Secrets in texts: known forms, and random strings found by token efficiency.

A tokenizer's vocabulary holds pieces of words, so ordinary strings, however
unusual, take few tokens for their length; random ones fall apart into pieces
of one or two characters.  Long strings of letters and digits with few
characters per token are reported, unless they are digests or identifiers of a
known form.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytrace.llm.words import text_array

KINDS = ("assign", "access", "hex", "random")

#: How the vocabulary's texts are split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{32,}")
#: Strings that hold a digit or change from lower to upper case.
_STRING = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*(?:[0-9]|[a-z][A-Z]))[A-Za-z0-9+/_=-]{20,}")
#: Digests in hexadecimal, UUIDs, plain numbers with separators, and words joined by separators.
_KNOWN = re.compile(r"(?:[0-9a-f]{32,128}|[0-9A-F]{32,128}|[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"
                    r"|[0-9+/_=-]+|(?:(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)[/_=+-]++)++(?:[A-Z]?[a-z]+|[A-Z]+|[0-9]+)?)")


def load_vocabulary(path: str):
    """The tiktoken encoding of a rank file."""
    import tiktoken

    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def find_secrets(text: str, vocabulary, most_chars_per_token: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points, the end exclusive."""
    spans = [("assign", *m.span()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 8]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    spans += [("hex", *m.span()) for m in _HEX.finditer(text)]
    known = list(spans)
    for m in _STRING.finditer(text):
        start, end = m.span()
        if any(a < end and start < b for _, a, b in known) or _KNOWN.fullmatch(m[0]):
            continue
        if end - start < most_chars_per_token * len(vocabulary.encode_ordinary(m[0])):
            spans.append(("random", start, end))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_secrets(docs: DataFrame, vocabulary: str, most_chars_per_token: float = 1.9,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, spans): every secret of each whole text.

    ``spans`` is an array of (kind, start, end), empty for a text without
    secrets, an empty or a NULL one.  Kinds: ``assign`` (a secret's name and a
    value of 8 or more characters), ``access`` (access key ids of 16 or more),
    ``hex`` (32 or more lower-case digits) and ``random`` (at least 20
    characters with fewer than ``most_chars_per_token`` per token, outside the
    others).  Rows are judged one by one, so repeated rows, NULL ids and empty
    tables need no special care; other columns are ignored.
    """
    schema = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(vocabulary)
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in
                      find_secrets(text.as_py(), encoding, most_chars_per_token)]
                     for text in text_array(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, schema)], names=[id_col, "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` long, spans array<struct<kind: string, start: long, end: long>>")


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact_secrets(docs: DataFrame, vocabulary: str, mask: str = "[secret]", most_chars_per_token: float = 1.9,
                   text_col: str = "text") -> DataFrame:
    """The same rows and columns, each secret in ``text_col`` replaced by ``mask``; overlapping ones by one."""
    place, schema = docs.columns.index(text_col), docs.schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_vocabulary(vocabulary)
        for batch in batches:
            clean = []
            for text in batch.column(place).to_pylist():
                out, at = [], 0
                for _, start, end in find_secrets(text or "", encoding, most_chars_per_token):
                    if start >= at:
                        out += [text[at:start], mask]
                    at = max(at, end)
                clean.append("".join(out) + text[at:] if at else text)
            columns = list(batch.columns)
            columns[place] = pa.array(clean, pa.string())
            yield pa.record_batch(columns, names=batch.schema.names)

    return docs.mapInArrow(run, schema)
