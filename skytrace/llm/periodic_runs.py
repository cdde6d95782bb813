"""Runs of repeated passages in texts, found through a grammar of each text.

Re-Pair compresses the word ids of a text: pairs of neighbouring symbols that
occur more than once become one new symbol, the most frequent first, until no
pair repeats; the rest is paired up into one tree.  A run lies across the
boundary of the smallest symbol that holds it.  So runs are searched at the
boundary of each distinct symbol, once, and carried over to every place where
the symbol stands; pieces cut off by a symbol's ends are merged into the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.words import split_words, text_array, text_slices

#: Periods tried at once; bounds a task's memory, not its results.
TRIED_AT_ONCE = 1_000_000


class _Words:
    """The word ids of a slice of texts, with hashes of all their stretches."""

    def __init__(self, ids: np.ndarray):
        self.ids = ids
        values = np.random.default_rng(1).integers(1, 2**63, int(ids.max(initial=0)) + 1, np.uint64)[ids]
        with np.errstate(over="ignore"):
            self._powers = np.cumprod(np.full(len(ids) + 1, 0x9E3779B97F4A7C15, np.uint64))
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * self._powers[:-1], dtype=np.uint64)])

    def may_equal(self, at: np.ndarray, later: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether two stretches have the same hash; equal stretches always do."""
        with np.errstate(over="ignore"):
            first = (self._sums[at + length] - self._sums[at]) * self._powers[later - at - 1]
            return first == self._sums[later + length] - self._sums[later]

    def end_of_period(self, at: int, period: int, limit: int) -> int:
        """The end of the longest stretch from ``at`` that repeats every ``period`` words, up to ``limit``."""
        k, step = at + period, 64
        while k < limit:
            to = min(limit, k + step)
            same = self.ids[k:to] == self.ids[k - period: to - period]
            if not same.all():
                return k + int(np.argmin(same))
            k, step = to, 2 * step
        return limit

    def start_of_period(self, end: int, period: int, limit: int) -> int:
        """The start of the longest stretch up to ``end`` that repeats every ``period`` words, from ``limit``."""
        k, step = end - period, 64
        while k > limit:
            to = max(limit, k - step)
            same = self.ids[to:k] == self.ids[to + period: k + period]
            if not same.all():
                return k - int(np.argmin(same[::-1]))
            k, step = to, 2 * step
        return limit


def _runs_across(words: _Words, begins: np.ndarray, cuts: np.ndarray, ends: np.ndarray,
                 exponent: int, shortest: int) -> list[tuple[int, int, int, int]]:
    """(symbol, start, end, period) of the runs across each symbol's boundary ``cuts``, within the symbol.

    A run of four periods has two of them on one side of the boundary, so that
    side starts with a stretch and its repetition.
    """
    found = []
    sizes = ends - begins
    for side, room in ((1, ends - cuts), (-1, cuts - begins)):
        most = np.where(sizes >= shortest, np.minimum(room // 2, sizes // exponent), 0)
        upto = np.cumsum(most)
        first = 0
        while first < len(most):
            done = upto[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(upto, done + TRIED_AT_ONCE, side="right")))
            many = most[first:last]
            owner = np.repeat(np.arange(first, last), many)
            period = np.arange(len(owner)) - np.repeat(np.cumsum(many) - many, many) + 1
            cut = cuts[owner]
            near = cut if side > 0 else cut - 1
            alike = words.ids[near] == words.ids[near + side * period]
            owner, period, cut = owner[alike], period[alike], cut[alike]
            at = cut if side > 0 else cut - 2 * period
            alike = words.may_equal(at, at + period, period)
            owner, period = owner[alike], period[alike]
            for lo, hi in _groups(owner):
                k, k_periods = int(owner[lo]), period[lo:hi]
                while len(k_periods):
                    p, cut = int(k_periods[0]), int(cuts[k])
                    start = words.start_of_period(cut + p if side > 0 else cut, p, int(begins[k]))
                    end = words.end_of_period(cut if side > 0 else cut - p, p, int(ends[k]))
                    if end - start >= max(shortest, exponent * p):
                        found.append((k, start, end, p))
                    # Longer periods within this stretch are multiples of its own.
                    reach = max((end - cut if side > 0 else cut - start) // 2, p)
                    k_periods = k_periods[np.searchsorted(k_periods, reach, side="right"):]
            first = last
    return found


def _groups(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """(from, to) of each stretch of equal keys."""
    if len(keys):
        edges = np.flatnonzero(np.diff(keys)) + 1
        yield from zip([0, *edges.tolist()], [*edges.tolist(), len(keys)])


def _repeated_pairs(symbols: np.ndarray, joined: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(places, pair numbers) of the pairs to replace now.

    A pair is replaced where it occurs more often than the pairs it overlaps;
    in a row of equal symbols every second pair is.
    """
    at = np.flatnonzero(joined)
    _, number, count = np.unique(symbols[at] << 32 | symbols[at + 1], return_inverse=True, return_counts=True)
    mixed = np.arange(len(count), dtype=np.int64) * 0x9E3779B1 % 2**32
    weight = np.full(len(symbols) + 1, -1, np.int64)
    weight[at + 1] = np.where(count > 1, count << 32 | mixed, -1)[number]
    before, own, after = weight[:-2], weight[1:-1], weight[2:]
    new = np.concatenate([[True], own[1:] != own[:-1]])
    places = np.arange(len(own))
    even = (places - np.maximum.accumulate(np.where(new, places, 0))) % 2 == 0
    chosen = np.flatnonzero((own > 0) & (own >= before) & (own >= after) & even)
    numbers = np.zeros(len(symbols), np.int64)
    numbers[at] = number
    return chosen, numbers[chosen]


def find_runs(ids: np.ndarray, text_ends: np.ndarray, exponent: int = 4, shortest: int = 6) -> np.ndarray:
    """Rows (start, end, period) of all runs in the texts whose word ids lie one after the other in ``ids``."""
    none = np.zeros((0, 3), np.int64)
    if not len(ids):
        return none
    ids = ids.astype(np.int64)
    text = np.repeat(np.arange(len(text_ends)), np.diff(text_ends, prepend=0))
    # A word of a run occurs in it once a period: rarer words part the text, and shorter parts hold no run.
    _, symbols, count = np.unique(text << 32 | ids, return_inverse=True, return_counts=True)
    kept = count[symbols] >= exponent
    part = np.cumsum(~kept | np.concatenate([[True], text[1:] != text[:-1]]))
    kept &= np.bincount(part[kept], minlength=part[-1] + 1)[part] >= shortest
    starts = np.flatnonzero(kept)
    if not len(starts):
        return none
    words = _Words(ids)
    symbols, part = symbols[starts].astype(np.int64), part[starts]
    ends, fresh, repeats, found = starts + 1, int(symbols.max()) + 1, True, []
    while True:
        joined = part[1:] == part[:-1]
        if not joined.any():
            break
        if repeats:
            at, number = _repeated_pairs(symbols, joined)
            repeats = bool(len(at))
        if not repeats:
            places = np.arange(len(part))
            first = np.maximum.accumulate(np.where(np.concatenate([[True], ~joined]), places, 0))
            at = np.flatnonzero(joined & ((places - first)[:-1] % 2 == 0))
            number = np.arange(len(at))
        _, one, symbol = np.unique(number, return_index=True, return_inverse=True)
        across = _runs_across(words, starts[at[one]], starts[at[one] + 1], ends[at[one] + 1], exponent, shortest)
        if across:
            order = np.argsort(symbol, kind="stable")
            upto = np.searchsorted(symbol[order], np.arange(len(one) + 1))
            for k, start, end, period in across:
                moved = starts[at[order[upto[k]: upto[k + 1]]]] - starts[at[one[k]]]
                found.append(np.stack([moved + start, moved + end, np.full(len(moved), period)], axis=1))
        symbols[at], ends[at] = fresh + symbol, ends[at + 1]
        fresh += len(one)
        keep = np.ones(len(symbols), bool)
        keep[at + 1] = False
        symbols, part, starts, ends = symbols[keep], part[keep], starts[keep], ends[keep]
    return _merged(np.concatenate(found)) if found else none


def _merged(runs: np.ndarray) -> np.ndarray:
    """The runs by start, then period, without pieces that lie within a run of the same period."""
    runs = runs[np.lexsort((-runs[:, 1], runs[:, 0], runs[:, 2]))]
    reach = runs[:, 1] + np.unique(runs[:, 2], return_inverse=True)[1] * (int(runs[:, 1].max()) + 1)
    longer = np.concatenate([[True], reach[1:] > np.maximum.accumulate(reach)[:-1]])
    runs = runs[longer]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def repeated_runs(docs: DataFrame, exponent: int = 4, shortest: int = 6,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, runs, collapsed): the runs of each whole text, and the text without the repetitions.

    A run is a stretch of words with smallest period q (words q apart are the
    same) of at least ``exponent`` periods and ``shortest`` words, which no
    neighbouring word extends.  ``runs`` holds (start, length, period) in words
    from 0, by start, then period.  ``collapsed`` has the words outside runs and
    each run's first q words, joined by one space; a word that any run repeats
    is left out.  Words are runs of characters other than space and tab to
    carriage return, compared as they are.  A NULL, empty or blank text has no
    runs and an empty ``collapsed``.  Repeated rows and NULL ids are treated
    like others; an empty table gives no rows; other columns are ignored.
    ``exponent`` is at least 4.
    """
    if exponent < 4:
        raise ValueError("runs of fewer than four periods are not searched")
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in text_slices(text_array(batch.column(1))):
                codes, ends, words = split_words(texts)
                runs = find_runs(codes, ends, exponent, shortest)
                begins = np.concatenate([[0], ends[:-1]])
                owner = np.searchsorted(ends, runs[:, 0], side="right")
                fields = [pa.array(runs[:, 0] - begins[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])]
                upto = np.searchsorted(owner, np.arange(len(ends) + 1))
                lists = pa.ListArray.from_arrays(pa.array(upto, pa.int32()),
                                                 pa.StructArray.from_arrays(fields, fields=list(run_type)))
                change = np.zeros(len(codes) + 1, np.int64)
                np.add.at(change, runs[:, 0] + runs[:, 2], 1)
                np.add.at(change, runs[:, 1], -1)
                kept = np.cumsum(change)[:-1] == 0
                upto = np.concatenate([[0], np.cumsum(kept)])[np.concatenate([[0], ends])]
                left = pa.ListArray.from_arrays(pa.array(upto, pa.int32()),
                                                pa.array(words, pa.string()).take(pa.array(codes[kept])))
                yield pa.record_batch([batch.column(0).slice(at, len(texts)), lists, pc.binary_join(left, " ")],
                                      names=[id_col, "runs", "collapsed"])

    schema = f"`{id_col}` long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)
