"""Runs of repeated passages, compared with a search of every start and period on small made-up texts."""

import numpy as np
import pytest

from skytrace.llm.periodic_runs import find_runs, repeated_runs


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing every pair of words."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        start = 0
        for i in range(len(words) - q + 1):
            if i == len(words) - q or words[i] != words[i + q]:
                if i + q - start >= max(6, 4 * q):
                    found.setdefault((start, i + q - start), q)
                start = i + 1
    return sorted((start, length, q) for (start, length), q in found.items())


def found_runs(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    ids = np.array([w for t in texts for w in t], np.int64)
    ends = np.cumsum([len(t) for t in texts])
    runs = find_runs(ids, ends)
    return [sorted((int(s - e + len(t)), int(to - s), int(q)) for s, to, q in runs if e - len(t) <= s < e)
            for t, e in zip(texts, ends)]


@pytest.mark.parametrize("alphabet", [1, 2, 3, 40])
def test_runs_of_random_texts_match_the_plain_search(alphabet):
    rng = np.random.default_rng(alphabet)
    texts = []
    for _ in range(250):
        parts = [rng.integers(0, alphabet, rng.integers(0, 12)).tolist() * int(rng.integers(1, 8)) for _ in range(4)]
        texts.append([w for p in parts for w in p[: rng.integers(0, len(p) + 1)]])
    assert found_runs(texts) == [plain_runs(t) for t in texts]


def test_runs_of_words_without_cubes_and_of_nested_repetitions_match_the_plain_search():
    parity = [bin(k).count("1") % 2 for k in range(1500)]
    fibonacci = [0]
    for _ in range(14):
        fibonacci = fibonacci + fibonacci[: len(fibonacci) * 2 // 3]
    nested = ([1] * 7 + [2]) * 9 + [3] + ([1] * 7 + [2]) * 4
    texts = [parity, fibonacci[:1200], nested, [5] * 1000, []]
    assert found_runs(texts) == [plain_runs(t) for t in texts]


def test_a_long_text_of_one_word_takes_no_quadratic_work():
    assert found_runs([[3] * 1_000_000]) == [[(0, 1_000_000, 1)]]


def test_texts_get_their_runs_and_the_text_without_repetitions(spark):
    texts = ["x a b a b a b a b a  y", "", None, " \t ", "no runs here", "z z z z z z", "z z z z z", "é " * 6]
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)] + [(0, texts[0], "x"), (None, "q", "x")],
                                 "doc_id long, text string, runs string")
    rows = repeated_runs(docs).collect()
    assert [r.doc_id for r in rows].count(0) == 2 and len(rows) == len(texts) + 2
    found = {r.doc_id: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert found == {0: ([(1, 9, 2)], "x a b y"), 1: ([], ""), 2: ([], ""), 3: ([], ""), 4: ([], "no runs here"),
                     5: ([(0, 6, 1)], "z"), 6: ([], "z z z z z"), 7: ([(0, 6, 1)], "é"), None: ([], "q")}
    assert repeated_runs(docs.limit(0)).collect() == []
