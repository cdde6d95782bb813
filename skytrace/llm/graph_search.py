"""Approximate nearest neighbours by robust-pruned directed graphs, one per shard.

A shard's graph is built in rounds over batches of its vectors: greedy searches
from the shard's centre propose neighbours, and pruning keeps a neighbour only
if no kept one is closer to it by the factor ``alpha``, which leaves short
edges in every direction and some long ones.  Queries run a beam search in
every shard, and their best results are merged.

Vectors on the same spot would prune each other, so a graph has each spot once
with the list of its rows, and a spot that is found stands for all of them.

Inner products are searched as distances: each vector gets one more component
that gives all of them the same length.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.store import create, open_at
from skytrace.llm.vectors import matrix, usable_vectors
from skytrace.session import new_run_dir


def beam_search(points: np.ndarray, edges: np.ndarray, start: int, queries: np.ndarray,
                beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(places, squared distances) of the ``beam`` nearest points that each query's walk finds.

    All queries walk together: each expands its nearest point not yet expanded,
    until its whole beam is.  ``edges`` has -1 where a point has fewer
    neighbours; missing results are -1 at an infinite distance.
    """
    m, lengths = len(queries), (points**2).sum(axis=1)
    own = (queries**2).sum(axis=1)
    beam = min(beam, len(points))
    places = np.full((m, beam), -1, np.int64)
    far = np.full((m, beam), np.inf)
    done = np.ones((m, beam), bool)
    seen = np.zeros((m, len(points) + 1), bool)  # the last column stands for a missing neighbour
    seen[:, -1] = True
    places[:, 0], done[:, 0], seen[:, start] = start, False, True
    far[:, 0] = own + lengths[start] - 2 * queries @ points[start]
    while True:
        live = np.flatnonzero(~done.all(axis=1))
        if not len(live):
            return places, far
        at = np.argmin(done[live], axis=1)  # beams are sorted: the first open one is the nearest
        done[live, at] = True
        next_ = edges[places[live, at]]
        fresh = ~seen[live[:, None], next_]
        seen[live[:, None], next_] = True
        gap = own[live, None] + lengths[next_] - 2 * np.einsum("qrd,qd->qr", points[next_], queries[live])
        all_far = np.concatenate([far[live], np.where(fresh, gap, np.inf)], axis=1)
        order = np.argsort(all_far, axis=1, kind="stable")[:, :beam]
        far[live] = np.take_along_axis(all_far, order, 1)
        places[live] = np.take_along_axis(np.concatenate([places[live], next_], axis=1), order, 1)
        closed = np.concatenate([done[live], ~fresh], axis=1)
        done[live] = np.take_along_axis(closed, order, 1) | np.isinf(far[live])


def robust_prune(points: np.ndarray, owners: np.ndarray, near: np.ndarray, alpha: float, degree: int) -> np.ndarray:
    """Up to ``degree`` diverse neighbours of each owner among its candidates ``near`` (-1: none)."""
    gap = ((points[near] - points[owners][:, None]) ** 2).sum(axis=2)
    gap[(near < 0) | (near == owners[:, None])] = np.inf
    order = np.argsort(gap, axis=1, kind="stable")
    near, gap = np.take_along_axis(near, order, 1), np.take_along_axis(gap, order, 1)
    kept = np.full((len(owners), degree), -1, np.int64)
    rows = np.arange(len(owners))
    for k in range(degree):
        best = np.argmin(gap, axis=1)
        some = np.isfinite(gap[rows, best])
        if not some.any():
            break
        chosen = near[rows, best]
        kept[some, k] = chosen[some]
        between = ((points[near] - points[chosen][:, None]) ** 2).sum(axis=2)
        gap[alpha**2 * between <= gap] = np.inf
        gap[rows, best] = np.inf
    return kept


def build_graph(points: np.ndarray, degree: int = 32, beam: int = 64, alpha: float = 1.2,
                seed: int = 0) -> tuple[np.ndarray, int]:
    """(edges, start): the pruned graph of a shard's points, and where searches begin."""
    n = len(points)
    start = int(((points - points.mean(axis=0)) ** 2).sum(axis=1).argmin())
    random = np.random.default_rng(seed)
    edges = random.integers(0, n, (n, degree)) if n > 1 else np.full((n, degree), -1)
    for factor in (1.0, alpha):
        order = random.permutation(n)
        for at in range(0, n, 512):
            owners = order[at: at + 512]
            found, _ = beam_search(points, edges, start, points[owners], beam)
            edges[owners] = robust_prune(points, owners, np.concatenate([found, edges[owners]], axis=1), factor, degree)
            # Neighbours get the edge back; those with no free place are pruned again.
            source = np.repeat(owners, degree)
            target = edges[owners].ravel()
            source, target = source[target >= 0], target[target >= 0]
            order_ = np.argsort(target, kind="stable")
            source, target = source[order_], target[order_]
            known, first, counts = np.unique(target, return_index=True, return_counts=True)
            back = np.full((len(known), min(int(counts.max(initial=1)), 2 * degree)), -1, np.int64)
            place = np.arange(len(target)) - np.repeat(first, counts)
            fits = place < back.shape[1]
            back[np.repeat(np.arange(len(known)), counts)[fits], place[fits]] = source[fits]
            for lo in range(0, len(known), 1024):
                some = known[lo: lo + 1024]
                edges[some] = robust_prune(points, some, np.concatenate([edges[some], back[lo: lo + 1024]], axis=1),
                                           factor, degree)
    return edges, start


def spots(points: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(order, first, bounds): rows sorted so that equal ones lie together, the first of each kind, and where each kind begins and ends."""
    points = np.ascontiguousarray(points + 0.0)  # -0.0 and 0.0 are one value with two codes
    codes = points.view(np.dtype((np.void, points.itemsize * points.shape[1]))).ravel()
    _, first, kind = np.unique(codes, return_index=True, return_inverse=True)
    order = np.argsort(kind, kind="stable")
    return order, first, np.searchsorted(kind[order], np.arange(len(first) + 1))


def members(kinds: np.ndarray, bounds: np.ndarray, most: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """(place in ``kinds``, row) of the first ``most`` rows of each kind, all by default."""
    counts = bounds[kinds + 1] - bounds[kinds]
    counts = counts if most is None else np.minimum(counts, most)
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    return np.repeat(np.arange(len(kinds)), counts), np.repeat(bounds[kinds], counts) + nth


def nearest_vectors(df: DataFrame, queries: DataFrame, k: int = 20, shard_rows: int = 4000, degree: int = 32,
                    beam: int = 96, query_rows: int = 1000, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, id_col, score): each query's ``k`` largest inner products among the other rows found.

    Results are nearest first, ties to the smaller id; ``score`` is the inner
    product of the original vectors in double precision.  A query is never its
    own result.  Vectors that are NULL, zero or have a NULL or non-finite
    component take no part, nor do rows with a NULL id; a row repeated under one
    id is one result.  Vectors are compared with those of their own length.  An
    empty table or query set gives no rows; other columns are ignored.

    Every row is indexed in a shard of about ``shard_rows``; queries visit all
    shards of their length in blocks of about ``query_rows``.  Of query rows that
    share an id, the one with the smallest vector counts.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "neighbours")
    usable_vectors(df, id_col, vector_col).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    lengths = rows.groupBy("length").agg(
        F.ceil(F.count("*") / shard_rows).alias("shards"),
        F.max(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)).alias("longest"))
    lengths.write.parquet(f"{folder}/lengths")
    lengths = F.broadcast(spark.read.parquet(f"{folder}/lengths"))

    def index(group: pa.Table) -> pa.Table:
        ids, vectors = group.column("id").to_numpy(), matrix(group.column("vector"))
        order = np.argsort(ids, kind="stable")
        ids, vectors = ids[order], vectors[order]
        # Rows with equal vectors share one, and vectors that single precision cannot tell apart share a spot.
        order, first, copies = spots(vectors)
        ids, vectors = ids[order], vectors[first]
        new = np.append(True, ids[1:] != ids[:-1])  # a row repeated under one id counts once
        new[copies[:-1]] = True
        ids, copies = ids[new], np.append(0, np.cumsum(new))[copies]
        rest = np.sqrt(np.maximum(0, group.column("longest")[0].as_py() - (vectors**2).sum(axis=1)))
        points = np.column_stack([vectors, rest]).astype(np.float32)
        order, first, shared = spots(points)
        edges, start = build_graph(points[first], degree)
        path, out = create(f"{folder}/graphs", ".graph")
        with out:
            pickle.dump({"start": start, "ids": ids, "copies": copies, "vectors": vectors, "alike": order, "shared": shared,
                         "points": points[first], "edges": edges.astype(np.int32)}, out)
        return pa.table({"length": group.column("length")[:1], "shard": group.column("shard")[:1], "path": [path]})

    (rows.join(lengths, "length").withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards"))).groupBy("length", "shard")
     .applyInArrow(index, "length int, shard long, path string").write.parquet(f"{folder}/index"))
    listed = spark.read.parquet(f"{folder}/index").inputFiles()

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asking = pa.Table.from_batches(batches, asked_schema)
        lengths = asking.column("length").to_numpy()
        for length in np.unique(lengths).tolist():
            some = asking.filter(pa.array(lengths == length))
            asked_ids, wanted = some.column("id").to_numpy(), matrix(some.column("vector"))
            best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
            for file in listed:
                with open_at(file) as manifest:
                    graphs = pq.read_table(manifest, columns=["length", "path"]).to_pylist()
                for path in sorted(g["path"] for g in graphs if g["length"] == length):
                    with open_at(path) as stored:
                        found = _search_shard(pickle.load(stored), asked_ids, wanted, beam, k)
                    q, ids, score = (np.concatenate(pair) for pair in zip(best, found))
                    order = np.lexsort((ids, -score, q))
                    q, ids, score = q[order], ids[order], score[order]
                    top = np.arange(len(q)) - np.searchsorted(q, q) < k
                    best = q[top], ids[top], score[top]
            q, ids, score = best
            rank = np.arange(len(q)) - np.searchsorted(q, q) + 1
            yield pa.record_batch([pa.array(asked_ids[q]), pa.array(rank.astype(np.int32)), pa.array(ids), pa.array(score)],
                                  names=["query_id", "rank", id_col, "score"])

    asked = (usable_vectors(queries, id_col, vector_col).groupBy("id").agg(F.min(F.struct("length", "vector")).alias("least"))
             .select("id", "least.length", "least.vector"))
    asked_schema = pa.schema([("id", pa.int64()), ("length", pa.int32()), ("vector", pa.list_(pa.float64()))])
    asked = asked.select(F.col("id").cast("long"), F.col("length").cast("int"), F.col("vector").cast("array<double>"))
    blocks = max(1, -(-asked.count() // query_rows))
    return (asked.repartition(blocks)
            .mapInArrow(search, f"query_id long, rank int, `{id_col}` long, score double"))


def _search_shard(graph: dict, asked_ids: np.ndarray, wanted: np.ndarray, beam: int,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(place of the query, id, inner product) of each query's best ``k`` rows found in one shard."""
    ids, copies, alike, shared = (graph[name] for name in ("ids", "copies", "alike", "shared"))
    found, _ = beam_search(graph["points"], graph["edges"].astype(np.int64), graph["start"],
                           np.column_stack([wanted, np.zeros(len(wanted))]).astype(np.float32), beam + k)
    q, place = np.nonzero(found >= 0)
    at, hit = members(found[q, place], shared)
    q, hit = q[at], alike[hit]
    score = np.einsum("ij,ij->i", wanted[q], graph["vectors"][hit])
    # Copies have equal scores and go by id, so no more than k of them and the query itself can count.
    at, hit = members(hit, copies, k + 1)
    q, score = q[at], score[at]
    other = ids[hit] != asked_ids[q]
    q, hit, score = q[other], hit[other], score[other]
    order = np.lexsort((ids[hit], -score, q))
    q, hit, score = q[order], ids[hit[order]], score[order]
    # A row repeated under one id with different vectors is one result.
    _, once = np.unique(np.stack([q, hit]), axis=1, return_index=True)
    once.sort()
    q, hit, score = q[once], hit[once], score[once]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return q[best], hit[best], score[best]
