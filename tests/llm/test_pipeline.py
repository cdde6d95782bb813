"""Steps of the document pipeline on small made-up rows."""

import os

import numpy as np
import pytest

import corpus_pipeline


def test_rows_with_repeated_or_missing_ids_are_told_apart(spark, tmp_path):
    rng = np.random.default_rng(5)
    texts = [" ".join(f"w{x}" for x in rng.integers(0, 10**6, 256)) for _ in range(7)]
    # One id for three texts, two texts without an id, and one text in four rows with two ids.
    ids = [1, 1, 1, None, None, 5, 6]
    rows = [*zip(ids, texts), (5, texts[5]), (5, texts[5]), (4, texts[5])]
    docs = spark.createDataFrame([(k, t, None, "a", len(t)) for k, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    steps = dict(corpus_pipeline.STAGES)
    for name in ("known_languages", "one_of_each_group", "mixed_sources"):
        steps[name](spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        if name != "known_languages":
            wanted = sorted(zip(texts, [1, 1, 1, None, None, 4, 6]))
            assert sorted((r.text, r.doc_id) for r in docs.collect()) == wanted


def test_all_steps_together_on_clean_odd_and_random_texts(spark, tmp_path):
    """Gibberish, copies and secrets go, clean texts stay whole, and columns with the names of inner ones stay."""
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    rng = np.random.default_rng(8)
    words = {"aa": ["kana", "tolu", "mira", "sopa", "lenu"], "bb": ["strix", "krund", "blosk", "drept", "gwarf"]}
    text = lambda lang, n: " ".join(f"{w}{rng.choice(list('aeiou'))}{w[:2]}" for w in rng.choice(words[lang], n))
    clean = [(k, text("aa" if k % 2 else "bb", 60), "aa" if k % 2 else "bb") for k in range(80)]
    # Made up for the test: two texts of random letters, a copy, a key, and texts without letters.
    odd = [(100, " ".join("".join(rng.choice(list("qwzxjkvbyfph"), 7)) for _ in range(60)), None),
           (101, "".join(map(chr, rng.integers(0x4E00, 0x5E00, 300))), None), (102, clean[3][1], None),
           (103, text("aa", 60) + " token = abcdefgh12345678", None), (104, "123 456", None), (105, None, None), (106, "", None)]
    docs = spark.createDataFrame([(i, t, lang, "s", len(t or ""), 7, "x", 9) for i, t, lang in clean + odd],
                                 "doc_id long, text string, lang string, source string, n_chars long, score int, lang_pred string, rounds int")
    kept = {}
    for name, step in corpus_pipeline.STAGES:
        step(spark, docs, "").write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = kept[name] = docs.collect()
        if name != "packed":
            assert {(r.score, r.lang_pred, r.rounds) for r in rows} == {(7, "x", 9)}
    ids = lambda name: sorted({r.doc_id for r in kept[name]})
    assert ids("known_languages") == [*range(80), 102, 103]
    assert ids("one_of_each_group") == [*range(80), 103]
    texts = {r.doc_id: r.text for r in kept["without_secrets"]}
    assert texts[103].endswith(" [secret]") and all(texts[i] == t for i, t, _ in clean)
    assert ids("mixed_sources") == ids("packed") == [*range(80), 103]
