"""Language identification by a bidirectional gated recurrent network over bytes.

Texts are read as bytes, A-Z in lower case, in runs of fixed length that cover
all of them.  One gated unit reads each run forwards and one backwards; a
linear layer on both states gives every position a distribution over the
languages, and a text's probabilities are the mean over its positions.  The
network is trained in numpy by backpropagation through time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from skytrace.llm.words import text_array, text_slices

UNKNOWN = "und"
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


@dataclass
class LanguageModel:
    """Weights by name, a row per gate or language: ``E`` (input), ``U`` (recurrent), one of each per direction; ``V``, ``c`` (output)."""

    languages: list[str]
    weights: dict[str, np.ndarray]
    run: int


def _read(table: np.ndarray, recurrent: np.ndarray, runs: np.ndarray, keep: list | None = None) -> Iterator[np.ndarray]:
    """The states (unit, run) of one direction after each position, in an array that the next position overwrites.

    ``keep`` collects what training needs.
    """
    size = recurrent.shape[1]
    state = np.zeros((size, runs.shape[1]), table.dtype)
    given = np.empty((3 * size, runs.shape[1]), table.dtype)
    own = np.empty_like(given)
    for column in runs:
        np.take(table, column, axis=1, out=given, mode="clip")
        np.matmul(recurrent, state, out=own)
        gates = given[: 2 * size]
        gates += own[: 2 * size]
        np.exp(np.minimum(np.negative(gates, out=gates), 80, out=gates), out=gates)
        gates += 1
        np.reciprocal(gates, out=gates)
        update, reset = gates[:size], gates[size:]
        new = reset * own[2 * size:]
        new += given[2 * size:]
        np.tanh(new, out=new)
        if keep is not None:
            keep.append((state.copy(), update.copy(), reset.copy(), new, own[2 * size:].copy()))
        state -= new
        state *= update
        state += new
        yield state


def _learn(table, recurrent, runs, kept, blame) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of one direction's input table and recurrent weights, from the blame on its states."""
    d_table, d_recurrent = np.zeros_like(table), np.zeros_like(recurrent)
    d_given = np.empty((len(runs), len(table), runs.shape[1]), table.dtype)
    later = 0
    for t in range(len(runs) - 1, -1, -1):
        state, update, reset, new, own = kept[t]
        d = blame[t] + later
        d_new = d * (1 - update) * (1 - new**2)
        d_gates = np.concatenate([d * (state - new) * update * (1 - update), d_new * own * reset * (1 - reset)])
        d_own = np.concatenate([d_gates, d_new * reset])
        d_given[t] = np.concatenate([d_gates, d_new])
        d_recurrent += d_own @ state.T
        later = d * update + recurrent.T @ d_own
    np.add.at(d_table.T, runs.ravel(), d_given.transpose(0, 2, 1).reshape(-1, len(table)))
    return d_table, d_recurrent


def _positions(model: dict[str, np.ndarray], runs: np.ndarray) -> np.ndarray:
    """(position, language, run): the distribution over the languages at every position."""
    units = model["Uf"].shape[1]
    ahead, back = np.ascontiguousarray(model["V"][:, :units]), np.ascontiguousarray(model["V"][:, units:])
    scores = np.empty((len(runs), len(ahead), runs.shape[1]), np.float32)
    for t, state in enumerate(_read(model["Ef"], model["Uf"], runs)):
        np.matmul(ahead, state, out=scores[t])
    for t, state in enumerate(_read(model["Eb"], model["Ub"], runs[::-1])):
        scores[len(runs) - 1 - t] += back @ state
    return _shares(scores, model["c"])


def _shares(scores: np.ndarray, c: np.ndarray) -> np.ndarray:
    scores += c
    scores -= scores.max(axis=1, keepdims=True)
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=1, keepdims=True)
    return scores


def train(texts: list[str], labels: list[str], units: int = 8, run: int = 96, steps: int = 400, batch: int = 128,
          rate: float = 0.03, seed: int = 5) -> LanguageModel:
    """Fit the network on runs from random places of the given excerpts, every position labelled with its language.

    Each step draws its excerpts from all languages alike.
    """
    languages = sorted(set(labels))
    random = np.random.default_rng(seed)
    scale = lambda *shape: random.normal(0, 0.3, shape).astype(np.float32)
    w = {"Ef": scale(3 * units, 256), "Eb": scale(3 * units, 256), "Uf": scale(3 * units, units),
         "Ub": scale(3 * units, units), "V": scale(len(languages), 2 * units), "c": np.zeros((len(languages), 1), np.float32)}
    data = [_LOWER[np.frombuffer(text.encode(), np.uint8)] for text in texts]
    of = [np.flatnonzero(np.array(labels, object) == x) for x in languages]
    first, second = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    for step in range(1, steps + 1):
        wanted = np.arange(batch) % len(languages)
        runs = np.zeros((run, batch), np.uint8)
        for column, language in enumerate(wanted):
            source = data[random.choice(of[language])]
            at = random.integers(0, max(1, len(source) - run + 1))
            part = source[at: at + run]
            runs[: len(part), column] = part
        kept_f, kept_b = [], []
        forward = np.array([state.copy() for state in _read(w["Ef"], w["Uf"], runs, kept_f)])
        backward = np.array([state.copy() for state in _read(w["Eb"], w["Ub"], runs[::-1], kept_b)])
        states = np.concatenate([forward, backward[::-1]], axis=1)
        real = (runs > 0)[:, None]
        error = (_shares(w["V"] @ states, w["c"]) - np.eye(len(languages), dtype=np.float32)[:, wanted]) * real
        error /= max(1, real.sum())
        grads = {"V": np.tensordot(error, states, ((0, 2), (0, 2))), "c": error.sum(axis=(0, 2))[:, None]}
        blame = w["V"].T @ error
        grads["Ef"], grads["Uf"] = _learn(w["Ef"], w["Uf"], runs, kept_f, blame[:, :units])
        grads["Eb"], grads["Ub"] = _learn(w["Eb"], w["Ub"], runs[::-1], kept_b, blame[::-1, units:])
        norm = np.sqrt(sum(float((g**2).sum()) for g in grads.values()))
        pace = rate * (1 - (step - 1) / steps)
        for k, g in grads.items():  # Adam, with the gradient's length held to 1
            g = g / max(1.0, norm)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g**2
            w[k] -= (pace * (first[k] / (1 - 0.9**step)) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return LanguageModel(languages, {k: v.astype(np.float32) for k, v in w.items()}, run)


def train_on(labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
             per_language: int = 1500, excerpt: int = 1000, gibberish: bool = False, **options) -> LanguageModel:
    """Fit a model on up to ``per_language`` excerpts of each language, one from a seeded place of each chosen text.

    The bound keeps training in the driver's memory; an excerpt is as good as
    its text, as each step reads a run of under 100 bytes from it.  Rows without
    a language or text are left out; a table without labelled texts gives a
    model without languages.  With ``gibberish`` the model also learns made-up
    strings of random letters as language ``und``.
    """
    pick = F.xxhash64(F.col(id_col), F.lit(3))
    place = F.pmod(F.xxhash64(F.col(id_col), F.lit(4)), F.greatest(F.length(text_col) - excerpt, F.lit(1))) + 1
    labelled = labelled.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), pick.alias("pick"), place.cast("int").alias("place"))
    # A seeded share of each language, twice what is wanted, so that only those texts are sorted. Counts: a row per language.
    counts = labelled.where("lang is not null").groupBy("lang").agg(F.count("*").alias("count"))
    rows = (labelled.where("length(text) > 0").join(F.broadcast(counts), "lang")
            .where(F.pmod("pick", F.lit(1_000_000)) * F.col("count") < 2_000_000 * per_language)
            .select("lang", "pick", F.substring("text", F.col("place"), F.lit(excerpt)).alias("text"))
            .withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("pick", "text")))
            .where(F.col("n") <= per_language).orderBy("lang", "n").collect())
    if not rows:
        return LanguageModel([], {}, 1)
    noise = random_strings(per_language, excerpt) if gibberish else []
    return train([r.text for r in rows] + noise, [r.lang for r in rows] + [UNKNOWN] * len(noise), **options)


def random_strings(count: int, length: int, seed: int = 6) -> list[str]:
    """Made-up texts of random letters and digits, each from its own part of the alphabets."""
    random = np.random.default_rng(seed)
    alphabets = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
                 *("".join(map(chr, range(a, b))) for a, b in ((0x3B1, 0x3CA), (0x430, 0x450), (0x5D0, 0x5EB), (0x627, 0x64B), (0x4E00, 0x5E00)))]
    texts = []
    for k in range(count):
        letters = np.array(list(alphabets[max(0, k % 12 - 5)]))
        letters = letters[random.permutation(len(letters))[: random.integers(8, len(letters) + 1)]]
        text = random.choice(letters, length)
        text[random.random(length) < 1 / random.integers(4, 30)] = " "
        texts.append("".join(text))
    return texts


def probabilities(model: LanguageModel, texts: pa.Array, most_runs: int = 4096) -> np.ndarray:
    """(text, language): the mean of each text's position probabilities; zero for an empty text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1].astype(np.int64)
    sizes = np.diff(offsets)
    out = np.zeros((len(texts), len(model.languages)))
    if not sizes.sum():
        return out
    data = _LOWER[np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0]: offsets[-1]]]
    runs = -(-sizes // model.run)
    owner = np.repeat(np.arange(len(texts)), runs)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(runs) - runs, runs)
    begins = offsets[owner] - offsets[0] + nth * model.run
    lengths = np.minimum(model.run, sizes[owner] - nth * model.run)
    data = np.append(data, np.zeros(model.run, np.uint8))
    for at in range(0, len(owner), most_runs):
        some = slice(at, at + most_runs)
        real = np.arange(model.run)[:, None] < lengths[some]
        rows = np.where(real, data[begins[some] + np.arange(model.run)[:, None]], 0)
        found = np.einsum("tlr,tr->rl", _positions(model.weights, rows), real.astype(np.float32))
        np.add.at(out, owner[some], found)
    return out / np.maximum(sizes, 1)[:, None]


def label_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", lang_col: str = "lang_pred",
                    score_col: str = "score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability, in place of columns so named.

    A text that is NULL or has no letter is ``und`` with score 0, and so is any under a model without languages.  Rows are
    judged one by one by their text alone; repeated rows get equal results.  An
    empty table gives no rows.
    """
    docs = docs.drop(lang_col, score_col)
    if not model.languages:
        return docs.withColumn(lang_col, F.lit(UNKNOWN)).withColumn(score_col, F.lit(0.0))
    place = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = text_array(batch.column(place))
            found = [probabilities(model, t) for _, t in text_slices(texts)]
            found = np.concatenate(found) if found else np.zeros((0, len(model.languages)))
            letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False).astype(bool)
            names = np.where(letters, np.array(model.languages, object)[found.argmax(axis=1)], UNKNOWN)
            scores = np.where(letters, np.clip(found.max(axis=1), 0, 1), 0.0)
            yield pa.record_batch([*batch.columns, pa.array(names, pa.string()), pa.array(scores)],
                                  names=[*batch.schema.names, lang_col, score_col])

    schema = StructType([*docs.schema.fields, StructField(lang_col, StringType()), StructField(score_col, DoubleType())])
    return docs.mapInArrow(run, schema)
