"""Personal data, compared with plain patterns and with every division of short texts.  All names and numbers are made up."""

import itertools
import random
import re

import numpy as np
import pytest

from skytrace.llm.personal_data import (BASE_KINDS, KINDS, SpanModel, _expected, _features, _spans_of, _TOKEN,
                                        find_personal_data, made_up_examples, passes_luhn, scan_personal_data,
                                        strict_spans, train_spans)


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    tests = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) < 256 for p in m[0].split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and passes_luhn(digits(m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15),
    }
    return sorted(((kind, *m.span()) for kind, (pattern, good) in tests.items() for m in re.finditer(pattern, text) if good(m)),
                  key=lambda s: (s[1], KINDS.index(s[0])))


@pytest.fixture(scope="module")
def model() -> SpanModel:
    return train_spans(made_up_examples(3000, 5))


def test_strict_forms_match_the_plain_patterns():
    rng = random.Random(1)
    parts = ["4111 1111 1111 1111", "4111-1111-1111-1112", "378282246310005", "+1 (555) 010-2030", "+", "@", ".", "-", " ",
             "a.b@c.d", "x@y", "1.2.3.4", "256.1.1.1", "0007", "é", "\n", "(", "12", "%", "com", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 14))) for _ in range(4000)]
    for text in texts + ["a@b.c%d@e.f", "1.2.3.4.5.6.7.8", "@@a@b.c", "x" * 50 + "@" + "a." * 20, "+1" + " " * 30 + "2"]:
        assert strict_spans(text) == plain_spans(text), text


def test_long_odd_texts_take_no_quadratic_time():
    for text in ("1" * 300_000, "a" * 300_000, "a@" * 100_000, "1." * 150_000, "+1 " * 100_000, "1 " * 150_000):
        strict_spans(text)


def test_checksum():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")


def test_best_division_and_probabilities_match_all_divisions():
    tokens = _TOKEN.findall("call 555 123 4567 89")
    spans = _spans_of(tokens)
    names = {f for i, j in spans for f in _features(tokens, i, j)}
    model = SpanModel({f: k for k, f in enumerate(sorted(names))}, np.random.default_rng(2).normal(0, 0.4, (len(names), 4)))
    scores = np.array([model.weights[[model.places[f] for f in _features(tokens, i, j)]].sum(axis=0) for i, j in spans])
    divisions = []
    for n in range(3):
        for chosen in itertools.combinations(range(len(spans)), n):
            if all(spans[a][1] <= spans[b][0] or spans[b][1] <= spans[a][0] for a, b in itertools.combinations(chosen, 2)):
                for kinds in itertools.product(range(4), repeat=n):
                    divisions.append((sum(scores[k, y] for k, y in zip(chosen, kinds)), list(zip(chosen, kinds))))
    best = max(divisions, key=lambda d: d[0])[1]
    assert model.best(tokens, 0.0) == sorted(((y, *spans[k]) for k, y in best), key=lambda s: s[1])
    total, share = sum(np.exp(s) for s, _ in divisions), np.zeros_like(scores)
    for score, division in divisions:
        for k, y in division:
            share[k, y] += np.exp(score) / total
    np.testing.assert_allclose(_expected(len(tokens), spans, scores), share, atol=1e-9)


def test_unseen_notations_are_found_and_other_numbers_left_alone(model):
    right = sum([(k.removeprefix("written_"), a, b) for k, a, b in find_personal_data(text, model, 2.0)] == spans
                for text, spans in made_up_examples(1000, 77))
    assert right > 930
    found = lambda text: [(k, text[a:b]) for k, a, b in find_personal_data(text, model, 2.0)]
    assert found("Write to jane.roe [at] example [dot] com today") == [("written_email", "jane.roe [at] example [dot] com")]
    assert found("Call (020) 555-0958 after nine") == [("written_phone", "(020) 555-0958")]
    assert found("blocked 203[.]10[.]113[.]77 again") == [("written_ip", "203[.]10[.]113[.]77")]
    for clean in ("We met at noon. The dog slept.", "order 20240117 shipped", "born 1984, moved 1999", "pi is 3.14159265358979"):
        assert found(clean) == []


def test_scan_gives_a_row_per_document(spark):
    texts = [None, "", "a@b.example and +1 (555) 010-2030", "x" * 100_000 + " 1.2.3.4", "a@b.example and +1 (555) 010-2030"]
    docs = spark.createDataFrame([(k % 4, t, 1) for k, t in enumerate(texts)] + [(None, "plain", 1)],
                                 "doc_id long, text string, spans int")
    rows = scan_personal_data(docs, examples=300).collect()
    assert sorted(((r.doc_id, [tuple(s) for s in r.spans]) for r in rows), key=str) == sorted([
        (0, []), (1, []), (2, [("email", 0, 11), ("phone", 16, 33)]), (3, [("ip", 100_001, 100_008)]),
        (0, [("email", 0, 11), ("phone", 16, 33)]), (None, [])], key=str)
    assert scan_personal_data(docs.limit(0), examples=300).collect() == []
    assert set(BASE_KINDS) < set(KINDS)
