"""Personal data in texts: strict forms by pattern, other notations by a semi-Markov conditional random field.

Patterns find e-mail addresses, IP addresses, payment card numbers and phone
numbers in their strict forms.  People also write "jane at example dot com",
"(020) 7946 0958" or "203[.]0[.]113[.]7".  For these a semi-Markov conditional
random field scores whole stretches of tokens by what they look like as a whole
(number and grouping of digits, separators, checksum, neighbours), and dynamic
programming over stretches of bounded length picks boundaries and kinds together.

There is no labelled corpus of such notations, so the model learns from examples
made by rule: each kind in many notations, among numbers that are none of them.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.words import text_array

BASE_KINDS = ("email", "ip", "card", "phone")
#: Kinds as they are listed; the written ones are those that the model adds.
KINDS = BASE_KINDS + tuple(f"written_{k}" for k in BASE_KINDS)

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether a number's last digit is its checksum, as on payment cards."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(2 * d - 9 * (d > 4) for d in values[1::2])) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of the strict forms, by start, then kind."""
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append(("email", start, done))
        at = text.find("@", max(at + 1, done))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) < 4 and int(p) < 256 for p in m.groups()):
            spans.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14 and 14 <= len(number := _digits(m[0])) <= 19 and passes_luhn(number):
            spans.append(("card", *m.span()))
    spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


#: What every notation holds: seven digits with little between them, or an "at" with a dot after it.
_ANCHOR = re.compile(r"(?<![0-9])[0-9](?:[^0-9A-Za-z\n]{0,3}[0-9]){6,}|@|(?<![A-Za-z])[aA][tT](?![A-Za-z])"
                     r"(?=[^\n]{1,40}?(?:[A-Za-z]\.[A-Za-z]|\[\.\]|[^A-Za-z][dD][oO][tT][^A-Za-z]))")
#: Marks that notations use; any other one, or a line's end, parts stretches.
_MARKS = frozenset("+().-/@_[]")
_TOKEN = re.compile(r"[0-9]+|[^\W\d_]+|[^\w\s]|_|\s+|\w")
#: Characters around an anchor that the model looks at, and the most tokens of a stretch.
AROUND, LONGEST = 48, 24


def _spans_of(tokens: list[str]) -> list[tuple[int, int]]:
    """The stretches of tokens that can be personal data at all."""
    digits = np.cumsum([0] + [len(t) if t[0] in "0123456789" else 0 for t in tokens]).tolist()
    ats = np.cumsum([0] + [t.lower() in ("@", "at") for t in tokens]).tolist()
    barred = [k for k, t in enumerate(tokens) if not (t.isalnum() or t in _MARKS or t.isspace() and "\n" not in t)]
    barred.append(len(tokens))
    spans, at = [], 0
    for i, token in enumerate(tokens):
        at += barred[at] < i
        if token.isalnum() or token in "+([":
            spans += [(i, j) for j in range(i + 1, min(barred[at], i + LONGEST) + 1) if tokens[j - 1].isalnum()
                      and (digits[j] - digits[i] >= 7 or (j - i > 4 and ats[j] - ats[i] == 1))]
    return spans


def _features(tokens: list[str], i: int, j: int) -> list[str]:
    """What a stretch of tokens looks like as a whole."""
    span = tokens[i:j]
    text = "".join(span)
    groups = [t for t in span if t[0] in "0123456789"]
    digits = "".join(groups)
    shape = "".join("9" if t[0] in "0123456789" else " " if t.isspace() else t.lower() if t.lower() in ("at", "dot")
                    else "a" if t.isalnum() else t for t in span)
    kind = "mixed" if any(t.isalpha() for t in span) and digits else "words" if not digits else "number"
    outside = lambda k: "" if not 0 <= k < len(tokens) else "9" if tokens[k][0] in "0123456789" else \
        " " if tokens[k].isspace() else "a" if tokens[k].isalnum() else tokens[k]
    before, after = outside(i - 1), outside(j)
    found = ["any", f"shape {shape}", f"{kind} digits {min(len(digits), 20)}", f"{kind} groups {min(len(groups), 7)}",
             f"{kind} before {before}", f"{kind} after {after}",
             f"{kind} before {outside(i - 2)}{before}", f"{kind} after {after}{outside(j + 1)}",
             f"{kind} marks {''.join(sorted({t for t in span if not t.isalnum() and not t.isspace()}))}",
             f"{kind} first {text[:1] if text[:1] in '+0([' else ''}", f"lengths {' '.join(str(len(g)) for g in groups)}"]
    if kind != "number":
        left, at, right = re.split("(@|at)", shape, maxsplit=1) if "@" in shape or "at" in shape else (shape, "", "")
        found += [f"left {left}", f"right {right}", f"around at {left[-2:]}{at}{right[:2]}"]
    if len(digits) >= 13:
        found.append(f"luhn {len(digits) <= 19 and passes_luhn(digits)}")
    if len(groups) == 4 and kind == "number":
        found.append(f"bytes {all(len(g) < 4 and int(g) < 256 for g in groups)}")
    return found


@dataclass
class SpanModel:
    """A semi-Markov conditional random field: a weight per feature of a stretch and kind; other tokens score 0."""

    places: dict[str, int]
    weights: np.ndarray

    def _known(self, tokens: list[str], spans: list[tuple[int, int]]) -> list[list[int]]:
        return [[self.places[f] for f in _features(tokens, i, j) if f in self.places] for i, j in spans]

    def best(self, tokens: list[str], margin: float) -> list[tuple[int, int, int]]:
        """(kind, from, to) of the likeliest division into stretches; one must beat its tokens by ``margin``."""
        spans = _spans_of(tokens)
        ending: dict[int, list[tuple[int, int, float]]] = {}
        for (i, j), known in zip(spans, self._known(tokens, spans)):
            scores = self.weights[known].sum(axis=0)
            kind = int(scores.argmax())
            ending.setdefault(j, []).append((i, kind, float(scores[kind]) - margin))
        total, back = [0.0], [None]
        for j in range(1, len(tokens) + 1):
            total.append(total[-1])
            back.append(None)
            for i, kind, score in ending.get(j, ()):
                if total[i] + score > total[j]:
                    total[j], back[j] = total[i] + score, (i, kind)
        out, j = [], len(tokens)
        while j:
            if back[j]:
                out.append((back[j][1], back[j][0], j))
            j = back[j][0] if back[j] else j - 1
        return out[::-1]


def train_spans(examples: list[tuple[str, list[tuple[str, int, int]]]], rounds: int = 4, rate: float = 0.3,
                decay: float = 1e-4) -> SpanModel:
    """Fit the model to texts with their (kind, start, end) spans by gradient steps on the likelihood."""
    cases, places = [], {}
    for text, spans in examples:
        tokens = _TOKEN.findall(text)
        ends = np.cumsum([0] + [len(t) for t in tokens]).tolist()
        can = _spans_of(tokens)
        known = [[places.setdefault(f, len(places)) for f in _features(tokens, i, j)] for i, j in can]
        gold = [(can.index((ends.index(a), ends.index(b))), BASE_KINDS.index(kind)) for kind, a, b in spans]
        if can:
            cases.append((len(tokens), can, known, gold))
    model = SpanModel(places, np.zeros((len(places), len(BASE_KINDS))))
    steps = np.full_like(model.weights, 1e-8)
    for _ in range(rounds):
        for n, can, known, gold in cases:
            flat, sizes = np.concatenate(known), [len(k) for k in known]
            scores = np.add.reduceat(model.weights[flat], np.cumsum([0, *sizes[:-1]]), axis=0)
            change = -_expected(n, can, scores)
            for k, kind in gold:
                change[k, kind] += 1
            slope = np.zeros_like(scores, shape=(len(flat), len(BASE_KINDS)))
            slope[:] = np.repeat(change, sizes, axis=0)
            rows, back = np.unique(flat, return_inverse=True)
            total = np.zeros((len(rows), len(BASE_KINDS)))
            np.add.at(total, back, slope)
            total -= decay * model.weights[rows]
            steps[rows] += total**2
            model.weights[rows] += rate * total / np.sqrt(steps[rows])
    return model


def _expected(n: int, spans: list[tuple[int, int]], scores: np.ndarray) -> np.ndarray:
    """The probability of each stretch and kind, by sums over all divisions before and after it."""
    whole = np.logaddexp.reduce(scores, axis=1).tolist()
    ending: dict[int, list[int]] = {}
    starting: dict[int, list[int]] = {}
    for k, (i, j) in enumerate(spans):
        ending.setdefault(j, []).append(k)
        starting.setdefault(i, []).append(k)
    before, after = [0.0] * (n + 1), [0.0] * (n + 1)
    for j in range(1, n + 1):
        before[j] = before[j - 1]
        for k in ending.get(j, ()):
            before[j] = np.logaddexp(before[j], before[spans[k][0]] + whole[k])
    for i in range(n - 1, -1, -1):
        after[i] = after[i + 1]
        for k in starting.get(i, ()):
            after[i] = np.logaddexp(after[i], after[spans[k][1]] + whole[k])
    outer = np.array([before[i] + after[j] - before[n] for i, j in spans])
    return np.exp(scores + outer[:, None])


def made_up_examples(count: int, seed: int) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Short texts with personal data in many notations, and with numbers that are none; all invented."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    word = lambda: "".join(rng.choice("abcdefghijklmnopqrstuvwxyz") for _ in range(rng.randint(1, 9)))
    pick = rng.choice

    def grouped(digits: str, sizes: list[int], mark: str) -> str:
        ends = np.cumsum([0, *sizes]).tolist()
        return mark.join(digits[a:b] for a, b in zip(ends, ends[1:]))

    def email() -> str:
        at = pick(["@", " at ", " AT ", "(at)", " (at) ", "[at]", " [at] ", " @ "])
        dot = pick([" dot ", " DOT ", "(dot)", " (dot) ", "[dot]", " [dot] ", "[.]", " . "]) if at == "@" or rng.random() < .7 else "."
        host = dot.join(word() for _ in range(rng.randint(2, 3)))
        name = pick([word(), f"{word()}.{word()}", f"{word()}{number(2)}", f"{word()}_{word()}"])
        return f"{name}{at}{host}"

    def ip() -> str:
        mark = pick(["[.]", "(.)", " . ", "."])
        return mark.join(str(rng.randint(10, 255)) for _ in range(4))

    def card(valid: bool = True) -> str:
        size = pick([15, 16, 16, 16])
        digits = number(size - 1)
        digits += next(d for d in "0123456789" if passes_luhn(digits + d) == valid)
        return grouped(digits, [4, 6, 5] if size == 15 else [4] * 4, pick([".", "/", "  ", " - ", "_", "-", " ", ""]))

    def phone() -> str:
        mark = pick([" ", "-", ".", " "])
        area, rest = number(3), mark.join([number(3), number(4)])
        return pick([f"({area}) {rest}", f"{area}{mark}{rest}", f"0{area} {number(3)}{mark}{number(4)}", f"(0{area}) {number(7)}",
                     f"00{number(2)} {area} {number(4)} {number(3)}", f"+{number(1)} ({area}) {rest}", f"+{number(2)}/{area}/{number(7)}"])

    def other() -> str:
        return pick([lambda: card(False), lambda: card(False), lambda: number(rng.randint(7, 30)),
                     lambda: f"20{number(2)}-0{number(1)}-1{number(1)} 1{number(1)}:{number(2)}:{number(2)}",
                     lambda: f"0{number(1)}/1{number(1)}/20{number(2)} {number(2)}", lambda: f"{number(3)},{number(3)},{number(3)}",
                     lambda: f"{number(5)}.{number(6)}", lambda: "".join(pick("0123456789abcdef") for _ in range(40)),
                     lambda: f"{number(8)}-{number(4)}-{number(4)}-{number(12)}", lambda: ".".join(number(2) for _ in range(6)),
                     lambda: f"978-{number(1)}-{number(4)}-{number(4)}-{number(1)}", lambda: " ".join(number(rng.randint(1, 5)) for _ in range(9)),
                     lambda: f"20{number(2)} 20{number(2)} 19{number(2)} {number(2)}", lambda: f"{word()} at {word()}. {word()} {word()}",
                     lambda: f"at {word()} {word()} dot {word()}", lambda: f"@{word()} {word()}. {word()}",
                     lambda: f"{number(3)}-{number(3)}", lambda: f"{number(4)} {number(4)}", lambda: f"{pick('$#')}{number(9)}"])()

    makers = {"email": email, "ip": ip, "card": card, "phone": phone}
    out = []
    for _ in range(count):
        kind = pick([*BASE_KINDS, None, None, None])
        middle = makers[kind]() if kind else other()
        before = "".join(word() + pick([" ", " ", ", ", ". "]) for _ in range(rng.randint(0, 4)))
        if before and rng.random() < 0.2:
            before = before.rstrip(" ,.") + pick([": ", " = \"", "\n"])
        after = pick(["", "."]) if rng.random() < 0.2 else pick([" ", ", ", ". ", "\n"]) + " ".join(word() for _ in range(rng.randint(1, 4)))
        out.append((before + middle + after, [(kind, len(before), len(before) + len(middle))] if kind else []))
    return out


def find_personal_data(text: str, model: SpanModel, margin: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) by start, then kind, in code points, the end exclusive."""
    spans = strict_spans(text)
    windows, covered, at = [], iter(sorted((a, b) for _, a, b in spans)), (0, 0)
    for m in _ANCHOR.finditer(text):
        while at and at[1] <= m.start():
            at = next(covered, None)
        if at and at[0] < m.end():
            continue
        start, end = max(0, m.start() - AROUND), min(len(text), m.end() + AROUND)
        if windows and start <= windows[-1][1]:
            windows[-1][1] = end
        else:
            windows.append([start, end])
    for start, end in windows:
        # A window ends between tokens, so that no number is seen cut.
        while start and text[start - 1].isalnum() and text[start].isalnum():
            start -= 1
        while end < len(text) and text[end - 1].isalnum() and text[end].isalnum():
            end += 1
        tokens = _TOKEN.findall(text[start:end])
        ends = np.cumsum([start] + [len(t) for t in tokens]).tolist()
        for kind, i, j in model.best(tokens, margin):
            if not any(a < ends[j] and ends[i] < b for _, a, b in spans):
                spans.append((f"written_{BASE_KINDS[kind]}", ends[i], ends[j]))
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def scan_personal_data(docs: DataFrame, margin: float = 2.0, examples: int = 3000, seed: int = 5,
                       id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, spans): all personal data of each whole text.

    ``spans`` is an array of (kind, start, end), empty for a text without any,
    an empty or a NULL one.  Kinds: ``email``, ``ip``, ``card`` (14 to 19 digits
    with a valid checksum) and ``phone`` (a plus sign and 10 to 15 digits) in
    strict form; ``written_email`` and so on for other notations, outside the
    strict ones.  A larger ``margin`` adds fewer of the latter.  The model
    learns from ``examples`` made-up texts.  Rows are judged one by one, so
    repeated rows, NULL ids and empty tables need no special care; other
    columns are ignored.
    """
    model = docs.sparkSession.sparkContext.broadcast(train_spans(made_up_examples(examples, seed)))
    schema = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), s)) for s in find_personal_data(text.as_py(), model.value, margin)]
                     for text in text_array(batch.column(1))]
            yield pa.record_batch([batch.column(0), pa.array(found, schema)], names=[id_col, "spans"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(
        run, f"`{id_col}` long, spans array<struct<kind: string, start: long, end: long>>")
