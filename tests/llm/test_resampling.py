"""Resampling towards target texts, compared with hashing every feature's text on small made-up rows."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from skytrace.llm.resampling import continued_crc, resample_towards


def buckets_of(text: str | None) -> list[int]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    features = words + [" ".join(p) for p in zip(words, words[1:])]
    return [zlib.crc32(f.encode()) % 10_000 for f in features]


def plain_rows(docs: list, target: list) -> list[tuple]:
    features = [buckets_of(text) for _, text in docs]
    corpus, wanted = Counter(b for f in features for b in f), Counter(b for t in target for b in buckets_of(t))
    s_all, t_all = corpus.total() + 10_000, wanted.total() + 10_000
    gain = lambda b: math.floor(1000 * math.log((wanted[b] + 1) * s_all / ((corpus[b] + 1) * t_all)))
    rows = []
    for (doc_id, _), found in zip(docs, features):
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
    able = sorted((r for r in rows if r[1] >= 39), key=lambda r: (-r[3], r[0]))
    for k, row in enumerate(able[: 25 * len(able) // 100]):
        row[4] = k + 1
    return sorted(map(tuple, rows))


def test_crc_of_joined_texts():
    rng = np.random.default_rng(0)
    pairs = [(rng.bytes(int(a)), rng.bytes(int(b))) for a, b in rng.integers(0, 700, (50, 2))]
    first, second = (np.array([zlib.crc32(p[k]) for p in pairs], np.uint32) for k in (0, 1))
    found = continued_crc(first, second, np.array([len(b) for _, b in pairs]))
    assert found.tolist() == [zlib.crc32(a + b) for a, b in pairs]


def test_weights_and_draws_match_plain_hashing(spark):
    rng = np.random.default_rng(3)
    vocabulary = [f"w{k}" for k in range(30)] + ["Über", "中文", "x" * 300, "A1"]
    shares = np.arange(34, 0, -1) ** 2.0
    texts = [" ".join(rng.choice(vocabulary, rng.integers(0, 90), p=shares / shares.sum())) for _ in range(300)]
    texts += [None, "", " \t.,-", "one", "don't STOP\x00now\x7f", "same words " * 4000, texts[0], texts[0]]
    docs, target = list(enumerate(texts)), ["w1 w2 über w1 w2", None, "中文 x. Y", ""]
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int")
    wanted = spark.createDataFrame([(t,) for t in target], "text string")
    found = resample_towards(frame, wanted).collect()
    assert sorted(map(tuple, found), key=lambda r: r[0]) == plain_rows(docs, target)
    assert resample_towards(frame.limit(0), wanted).collect() == []
    assert {r.weight for r in resample_towards(frame.limit(3), wanted.limit(0)).collect()} != {None}


def test_null_and_repeated_ids_are_drawn_row_by_row(spark):
    text = "a few words that are repeated " * 4
    rows = resample_towards(spark.createDataFrame([(None, text)] * 4 + [(5, text)] * 4, "doc_id long, text string"),
                            spark.createDataFrame([(text,)], "text string")).collect()
    assert len(rows) == 8 and sorted(r.rank for r in rows if r.rank) == [1, 2]
