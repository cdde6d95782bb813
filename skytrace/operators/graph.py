"""Graph algorithms as iterated DataFrame joins.

Each iteration is a join and an aggregation over the edge table; lineage is
cut with ``DataFrame.checkpoint()`` (written to the session's checkpoint
folder), so plans stay small and a lost executor only recomputes the last
iteration.  The driver only reads one number per round (whether the edge
set changed, or the L1 change), never the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytrace.session import work_dir


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the vertex's smallest neighbour (or itself)."""
    nbr = _both_ways(edges)
    smallest = nbr.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    linked = (nbr.where(F.col("b") > F.col("a")).join(smallest, "a")
              .select(F.col("b").alias("a"), F.col("m").alias("b")))
    return linked.where(F.col("a") != F.col("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    nbr = _both_ways(edges).where(F.col("b") < F.col("a"))
    smallest = nbr.groupBy("a").agg(F.min("b").alias("m"))
    linked = (nbr.join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
              .union(smallest.select("a", F.col("m").alias("b"))))
    return linked.where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst",
                         max_rounds: int = 1000) -> DataFrame:
    """(v, component): component is the smallest vertex id reachable from the vertex.

    Alternating large-star and small-star rounds (Kiveris et al., 2014): each
    rewires edges towards the smallest vertex in reach without changing the
    components, and the graph converges to one star per component, centred
    on its smallest vertex, in a number of rounds logarithmic in the graph
    size rather than proportional to its diameter.  Each round checkpoints
    the edge set and reads back one number (whether it changed).
    """
    spark = edges.sparkSession
    work_dir(spark)
    graph = (edges.select(F.col(src).alias("a"), F.col(dst).alias("b"))
             .where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
             .checkpoint())
    vertices = (graph.select(F.col("a").alias("v")).union(graph.select(F.col("b").alias("v")))
                .distinct().checkpoint())
    for _ in range(max_rounds):
        after = _small_star(_large_star(graph).checkpoint())
        canon = after.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        canon = canon.checkpoint()
        changed = (canon.withColumn("_new", F.lit(True))
                   .join(graph.withColumn("_old", F.lit(True)), ["a", "b"], "full_outer")
                   .where(F.col("_new").isNull() | F.col("_old").isNull()).limit(1).count())
        graph = canon
        if changed == 0:
            break
    else:
        raise RuntimeError(f"components did not settle within {max_rounds} rounds")
    star = _both_ways(graph).groupBy(F.col("a").alias("v")).agg(F.min("b").alias("m"))
    return (vertices.join(star, "v", "left")
            .select("v", F.least(F.col("v"), F.coalesce("m", F.col("v"))).alias("component")))


def pagerank(nodes: DataFrame, edges: DataFrame, node: str = "id", src: str = "src",
             dst: str = "dst", weight: str = "weight", damping: float = 0.85,
             tol: float = 1e-10) -> DataFrame:
    """(id, score): weighted PageRank; dangling nodes spread their score evenly; scores sum to 1.

    With uniform teleport and uniform redistribution of dangling mass, the
    PageRank vector is proportional to x = Σ_k A^k b, where A = d·M moves a
    node's value along its out-edges in proportion to weight (dangling nodes
    move nothing) and b = 1/N; the vector is normalized once at the end.

    The series is summed by x ← A·x + b (one join and one aggregation per
    step) until the L1 change falls below ``tol``/2; as every x_i is at least
    1/N, sum(x) >= 1 and this bounds the change of the normalized vector by
    ``tol``.

    Lineage is cut with ``checkpoint()`` every block of steps.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    ids = nodes.select(F.col(node).alias("id")).distinct().checkpoint()
    n = ids.count()
    if n == 0:
        return spark.createDataFrame([], "id string, score double")
    out_w = edges.groupBy(F.col(src).alias("s")).agg(F.sum(weight).alias("_out"))
    a = (edges.select(F.col(src).alias("s"), F.col(dst).alias("t"), F.col(weight).alias("w"))
         .join(out_w, "s")
         .select(F.col("t").alias("i"), F.col("s").alias("j"),
                 (F.lit(damping) * F.col("w") / F.col("_out")).alias("v"))
         .groupBy("i", "j").agg(F.sum("v").alias("v"))
         .checkpoint())
    base = 1.0 / n
    x = _series_by_iteration(ids, a, base, tol)
    total = x.agg(F.sum("v")).first()[0]
    return x.select(F.col("i").alias("id"), (F.col("v") / F.lit(total)).alias("score"))


def _matvec(m: DataFrame, vec: DataFrame) -> DataFrame:
    """(i, v) = Σ_j m(i, j) · vec(j)."""
    return (m.join(vec.toDF("j", "_x"), "j")
            .groupBy("i").agg(F.sum(F.col("v") * F.col("_x")).alias("v")))


def _series_by_iteration(ids: DataFrame, a: DataFrame, base: float, tol: float,
                         block: int = 10, max_blocks: int = 1000) -> DataFrame:
    def step(vec: DataFrame) -> DataFrame:
        inflow = _matvec(a, vec)
        return (ids.select(F.col("id").alias("i")).join(inflow, "i", "left")
                .select("i", (F.coalesce("v", F.lit(0.0)) + F.lit(base)).alias("v")))

    x = ids.select(F.col("id").alias("i"), F.lit(base).alias("v")).checkpoint()
    for _ in range(max_blocks):
        for _ in range(block - 1):
            x = step(x)
        before = x.checkpoint()
        x = step(before).checkpoint()
        change = (x.join(before.withColumnRenamed("v", "_prev"), "i")
                  .agg(F.sum(F.abs(F.col("v") - F.col("_prev")))).first()[0])
        if change is not None and change < tol / 2:
            return x
    raise RuntimeError(f"PageRank did not settle within {block * max_blocks} steps")
