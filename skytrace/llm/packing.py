"""Packing of tokenized examples into training sequences under several limits.

A sequence is filled by the dot-product heuristic for vector bin packing: of
the examples that fit, the next is the one whose tokens, segment and
loss-bearing tokens, as shares of the limits, have the largest dot product
with what is left of each.  Every task packs its own examples, window by
window, so nothing is shuffled; only the last sequence of a task can end short.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.tokens import SLICE_BYTES, text_encoder, id_bytes, with_end
from skytrace.llm.words import text_array, text_slices


@dataclass(frozen=True)
class Limits:
    """What one sequence may hold: tokens, pieces of examples, and tokens that bear loss."""

    tokens: int = 2048
    segments: int = 256
    loss: int = 2048


def fill_sequences(sizes: np.ndarray, losses: np.ndarray, limits: Limits, cut: bool) -> list[list[tuple[int, int, int]]]:
    """Sequences of pieces (example, start, length) that hold every token once.

    The loss-bearing tokens are an example's last ``losses``.  With ``cut``, the
    gap that no whole example fits is filled by cutting one; without it only
    examples over a limit are cut.  An example of no tokens is in no sequence.
    """
    most = min(limits.tokens, limits.loss)
    done, starts = [], np.zeros(len(sizes), np.int64)
    for k in np.flatnonzero(sizes > most):
        while sizes[k] - starts[k] > most:
            done.append([(int(k), int(starts[k]), most)])
            starts[k] += most
    full = np.array([limits.tokens, limits.segments, limits.loss], float)
    left = sizes - starts
    need = np.stack([left, np.ones(len(sizes)), np.minimum(left, losses)], axis=1)
    open_ = left > 0
    while open_.any():
        which = np.flatnonzero(open_)
        wanted, room, pieces = need[which], full.copy(), []
        waiting = np.ones(len(which), bool)
        while waiting.any():
            score = np.where(waiting & (wanted <= room).all(axis=1), wanted @ (room / full**2), -1.0)
            best = int(np.argmax(score))
            k = int(which[best])
            if score[best] < 0:
                gap = int(min(room[0], room[2]))
                if not cut or gap < 1 or room[1] < 1:
                    break
                best = int(np.argmax(np.where(waiting, wanted[:, 0], -1)))
                k = int(which[best])
                pieces.append((k, int(starts[k]), gap))
                starts[k] += gap
                need[k, 0] -= gap
                need[k, 2] = min(need[k, 0], losses[k])
                break
            pieces.append((k, int(starts[k]), int(wanted[best, 0])))
            room -= wanted[best]
            waiting[best], open_[k] = False, False
        done.append(pieces)
    return done


def split_short(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
    """Cut one sequence into sequences whose lengths are powers of two, the longest first."""
    out, pieces = [], pieces[::-1]
    left = sum(p[2] for p in pieces)
    while left:
        room = 1 << left.bit_length() - 1
        left -= room
        out.append([])
        while room:
            k, start, length = pieces.pop()
            take = min(room, length)
            out[-1].append((k, start, take))
            if take < length:
                pieces.append((k, start + take, length - take))
            room -= take
    return out


def pack_texts(docs: DataFrame, tokenizer: str, end_id: int, limits: Limits = Limits(), cut: bool = True,
               loss_share: float = 1.0, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id_col, start, length, ids, doc_tokens, sequence_id, offset): one row per piece.

    Every text is encoded whole and ends in ``end_id``; its last ``loss_share``
    of tokens bear loss.  ``start`` is the piece's place in its text, ``offset``
    its place in the sequence, ``ids`` little-endian unsigned 32-bit integers.
    Pieces lie in a sequence without gaps.  With ``cut`` a sequence that is not
    full, as it holds the most segments or is a task's last, is cut into
    sequences whose lengths are powers of two, which need no padding.  A NULL text is empty and has ``end_id`` alone.  Repeated rows and
    NULL ids are packed like others; an empty table gives no rows; other
    columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sequence = text_encoder(tokenizer), TaskContext.get().partitionId() << 32
        # Pieces of the sequence left open by the window before: owner, start in it, its size, ids.
        rest: list[tuple[int | None, int, int, np.ndarray]] = []

        def closed(pieces: list[tuple[int, int, int]]) -> list[list[tuple[int, int, int]]]:
            return split_short(pieces) if cut and sum(p[2] for p in pieces) < limits.tokens else [pieces]

        def rows(sequences, owners, starts, totals, ids, begins):
            nonlocal sequence
            flat = [(k, s, n, sequence + q) for q, pieces in enumerate(sequences) for k, s, n in pieces]
            sequence += len(sequences)
            k, s, n, q = (np.array(x, np.int64) for x in zip(*flat))
            ends = np.cumsum(n)
            new = np.concatenate([[True], q[1:] != q[:-1]])
            firsts = np.maximum.accumulate(np.where(new, ends - n, 0))
            out = ids[np.arange(ends[-1]) + np.repeat(begins[k] + s - ends + n, n)]
            return pa.record_batch(
                [owners.take(pa.array(k)), pa.array(starts[k] + s), pa.array(n), id_bytes(out, n),
                 pa.array(totals[k]), pa.array(q), pa.array(ends - n - firsts)],
                names=[id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            for at, texts in text_slices(text_array(batch.column(1)), SLICE_BYTES):
                ids, sizes = with_end(*encoder.encode(texts), end_id)
                owners = pa.concat_arrays([pa.array([r[0] for r in rest], pa.int64()),
                                           batch.column(0).slice(at, len(texts))])
                starts = np.concatenate([np.array([r[1] for r in rest], np.int64), np.zeros(len(texts), np.int64)])
                totals = np.concatenate([np.array([r[2] for r in rest], np.int64), sizes])
                ids = np.concatenate([*(r[3] for r in rest), ids])
                sizes = np.concatenate([np.array([len(r[3]) for r in rest], np.int64), sizes])
                begins = np.cumsum(sizes) - sizes
                losses = np.minimum(sizes, np.ceil(totals * loss_share).astype(np.int64))
                sequences = fill_sequences(sizes, losses, limits, cut)
                last = sequences.pop()
                sequences = [part for whole in sequences for part in closed(whole)]
                rest = [(owners[k].as_py(), int(starts[k]) + s, int(totals[k]), ids[begins[k] + s: begins[k] + s + n])
                        for k, s, n in last]
                if sequences:
                    yield rows(sequences, owners, starts, totals, ids, begins)
        if rest:
            sizes = np.array([len(r[3]) for r in rest], np.int64)
            pieces = [(k, 0, int(n)) for k, n in enumerate(sizes)]
            yield rows(closed(pieces), pa.array([r[0] for r in rest], pa.int64()),
                       np.array([r[1] for r in rest]), np.array([r[2] for r in rest]),
                       np.concatenate([r[3] for r in rest]), np.cumsum(sizes) - sizes)

    schema = (f"`{id_col}` long, start long, length long, ids binary, doc_tokens long, "
              "sequence_id long, offset long")
    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(run, schema)
