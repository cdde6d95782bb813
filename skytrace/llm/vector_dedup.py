"""Near-duplicate vectors by a subspace pigeonhole join.

Unit vectors of cosine c or more lie within a squared distance of 2 - 2c.  The
vectors are rotated onto their principal axes and cut into blocks of few
dimensions; the squared distance is the sum over the blocks, so in at least one
block a linked pair stays within that block's part of it.  Each block is joined
by range on its own: on its leading coordinate by cells as wide as the allowed
distance, then on all its dimensions.  Pairs that any block proposes are
checked on the full vectors.  Vectors of different lengths are joined apart.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.llm.store import create, open_at, stored
from skytrace.llm.vectors import by_length, matrix, usable_vectors
from skytrace.operators.graph import connected_components
from skytrace.session import new_run_dir

#: Room for rounding when a block proposes pairs; the final check is exact.
SLACK = 1e-9

#: Tasks that share the pairs of tiles, at most.
MOST_TASKS = 10_000


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _moments(rows: DataFrame) -> dict[int, np.ndarray]:
    """By length, the unit vectors' second moments about their mean, over all rows.

    Tasks send their sums row by row of the matrix and the executors add them up, so
    one matrix per length reaches the driver.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for length, batch in by_length(batches):
            units = _units(matrix(batch.column("vector")))
            # The last row holds the sum of the vectors themselves.
            part = np.vstack([units.T @ units, units.sum(axis=0)])
            total, n = sums.get(length, (0, 0))
            sums[length] = total + part, n + len(units)
        for total, n in sums.values():
            yield pa.record_batch([np.full(len(total), n), np.full(len(total), len(total) - 1, np.int32),
                                   np.arange(len(total), dtype=np.int32), pa.array(list(total), pa.list_(pa.float64()))],
                                  names=["n", "length", "line", "total"])

    def add(parts: pa.Table) -> pa.Table:
        total = matrix(parts["total"]).sum(axis=0)
        return pa.table({"n": [pc.sum(parts["n"]).as_py()], "length": parts["length"].slice(0, 1), "line": parts["line"].slice(0, 1),
                         "total": pa.array([total], pa.list_(pa.float64()))})

    schema, lines = "n long, length int, line int, total array<double>", {}
    for r in rows.mapInArrow(run, schema).groupBy("length", "line").applyInArrow(add, schema).collect():
        lines.setdefault(r.length, {})[r.line] = np.array(r.total) / r.n
    means = {length: found.pop(length) for length, found in lines.items()}
    return {length: np.stack([found[k] for k in range(length)]) - np.outer(means[length], means[length])
            for length, found in lines.items()}


def _cut(moments: np.ndarray, blocks: int, distance: float) -> tuple[list[np.ndarray], np.ndarray]:
    """The principal axes in up to ``blocks`` blocks, and each block's part of the squared ``distance``."""
    spread, axes = np.linalg.eigh(moments)
    blocks = max(1, min(blocks, len(moments)))
    # Axes by falling variance are dealt in turn, so every block leads with a wide one.
    order = [np.arange(len(moments))[::-1][k::blocks] for k in range(blocks)]
    shares = np.array([max(spread[o].sum(), 1e-6) for o in order])
    return [axes[:, o] for o in order], distance * shares / shares.sum()


def _local_groups(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` rows the smallest row reachable by the pairs."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == label).all():
            return label
        label = new


def _write_tile(folder: str, length: int, parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Store the parts' ids and vectors as one file and return its manifest row; single precision where that loses nothing."""
    table = pa.Table.from_batches(parts).select(["id", "vector"])
    vectors = matrix(table["vector"])
    with np.errstate(over="ignore"):
        short = vectors.astype(np.float32)
    vectors = short if (short == vectors).all() else vectors
    flat = pa.FixedSizeListArray.from_arrays(pa.array(vectors.ravel()), length)
    table = pa.table({"id": table["id"], "vector": flat})
    path, out = create(folder, ".arrow")
    with out, pa.ipc.new_file(out, table.schema) as file:
        file.write_table(table)
    return pa.record_batch([pa.array([length], pa.int32()), pa.array([path])], names=["length", "tile"])


def _read_tile(path: str) -> tuple[np.ndarray, np.ndarray]:
    """The ids and unit vectors of a tile."""
    with open_at(path) as file:
        table = pa.ipc.open_file(file).read_all()
        return table["id"].to_numpy().copy(), _units(matrix(table["vector"]))


def _compare_tiles(one: str, two: str, axes: list[np.ndarray], budgets: np.ndarray, cosine: float) -> pa.RecordBatch:
    """(id, links, lead) of the vectors linked between two tiles, or within one: number of links and a member of their group."""
    ids, units = _read_tile(one)
    left = right = np.arange(len(ids))
    if one != two:
        more, others = _read_tile(two)
        right = np.arange(len(ids), len(ids) + len(more))
        ids, units = np.concatenate([ids, more]), np.concatenate([units, others])
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    for block, (ax, budget) in enumerate(zip(axes, budgets)):
        part = units @ ax
        norms = (part**2).sum(axis=1)
        # A pair within a cell's width lies in one cell or in two neighbours.
        cell = np.floor(part[:, 0] / (np.sqrt(budget) + SLACK))
        by_cell = right[np.argsort(cell[right], kind="stable")]
        for c in np.unique(cell[left]):
            rows = left[cell[left] == c]
            near_by = by_cell[np.searchsorted(cell[by_cell], c - 1): np.searchsorted(cell[by_cell], c + 1, side="right")]
            for at in range(0, len(rows), 512):
                some = rows[at: at + 512]
                i, j = np.nonzero(norms[some, None] + norms[near_by] - 2 * part[some] @ part[near_by].T <= budget + 2 * SLACK)
                i, j = some[i], near_by[j]
                keep = ids[i] < ids[j] if one == two else ids[i] != ids[j]
                i, j = i[keep], j[keep]
                for lo in range(0, len(i), 100_000):
                    x, y = i[lo: lo + 100_000], j[lo: lo + 100_000]
                    linked = np.einsum("ij,ij->i", units[x], units[y]) >= cosine
                    x, y = x[linked], y[linked]
                    # The first block that holds the pair within its budget reports it.
                    apart = units[x] - units[y]
                    within = np.stack([((apart @ a) ** 2).sum(axis=1) <= t for a, t in zip(axes, budgets + SLACK)], axis=1)
                    mine = within.argmax(axis=1) == block
                    x, y = x[mine], y[mine]
                    links += np.bincount(x, minlength=len(ids)) + np.bincount(y, minlength=len(ids))
                    group = _local_groups(group[x], group[y], len(ids))[group]
    some = links > 0
    return pa.record_batch([pa.array(ids[some]), pa.array(links[some]), pa.array(ids[group[some]])], names=["id", "links", "lead"])


def link_vectors(df: DataFrame, cosine: float = 0.9, blocks: int = 4, tile_rows: int = 8192,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id_col, n_links, component_id, kept): one row per row of ``df``.

    Two vectors link when their cosine, in double precision, is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest id reachable by links, and the row with
    that id is ``kept``.  Vectors that are NULL, zero or have a NULL or
    non-finite component link with nothing, nor do rows with a NULL id, rows
    that share an id with each other or vectors of different lengths.  An empty
    table gives no rows; other columns are ignored.

    Each vector is stored once, in a file of at most ``tile_rows``; tasks read
    two such tiles at a time, so what is stored grows with the rows only and
    no cell has to fit in one task.
    """
    spark = df.sparkSession
    folder = new_run_dir(spark, "vectors")
    usable_vectors(df, id_col, vector_col).write.parquet(f"{folder}/rows")
    rows = spark.read.parquet(f"{folder}/rows")
    # A vector that is alone with its length has none to link with.
    shared = rows.groupBy("length").count().where("count > 1").select("length")
    rows = rows.join(F.broadcast(shared), "length", "left_semi")
    cuts = {length: _cut(moments, blocks, 2 - 2 * cosine) for length, moments in _moments(rows).items()}

    def tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list[pa.RecordBatch]] = {}
        for length, batch in by_length(batches):
            for at in range(0, len(batch), tile_rows):
                part = batch.slice(at, tile_rows)
                if sum(map(len, waiting.get(length, []))) + len(part) > tile_rows:
                    yield _write_tile(f"{folder}/tiles", length, waiting.pop(length))
                waiting.setdefault(length, []).append(part)
        for length, parts in waiting.items():
            yield _write_tile(f"{folder}/tiles", length, parts)

    tiles = stored(rows.mapInArrow(tile, "length int, tile string"), f"{folder}/tiles-written")
    pairs = stored(tiles.join(tiles.withColumnRenamed("tile", "other"), "length").where("tile <= other"), f"{folder}/tile-pairs")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield _compare_tiles(row["tile"], row["other"], *cuts[row["length"]], cosine)

    found = (pairs.repartition(max(1, min(pairs.count(), MOST_TASKS)))
             .mapInArrow(compare, "id long, links long, lead long"))
    found.write.parquet(f"{folder}/found")
    found = spark.read.parquet(f"{folder}/found")
    groups = connected_components(found, "id", "lead").toDF("id", "component")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(groups, "id", "left")
    return (df.select(F.col(id_col).cast("long").alias("id")).join(links, "id", "left")
            .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True))))
