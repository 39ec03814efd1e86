"""PageRank over a weighted edge table, as iterated DataFrame joins.

Each iteration joins the current ranks to the edges (one row per
``(src, dst)`` pair), sums the contributions per destination and adds the
teleport and dangling-node mass. Each iteration reads the previous ranks
three times (contributions, carry-over and dangling mass), so an
un-materialised chain of iterations grows quickly; lineage is therefore
cut with ``checkpoint()`` into the session's checkpoint folder every two
iterations, and the loop stops when no rank moves by more than the
relative tolerance.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterline.session import work_root


def pagerank(
    spark: SparkSession,
    edges: DataFrame,
    nodes: DataFrame | None = None,
    damping: float = 0.85,
    tolerance: float = 1e-7,
    max_iterations: int = 500,
    check_every: int = 2,
) -> DataFrame:
    """PageRank of a directed graph with edge weights.

    ``edges`` has ``src``, ``dst`` and ``weight`` (one row per pair; self
    loops allowed). Nodes are ``nodes`` (a ``node`` column) when given, else
    every ``src`` and ``dst``; they must include both. A node without out
    edges spreads its rank evenly over all nodes. Returns ``node`` and
    ``rank``; ranks sum to 1. Raises an error if ranks still move by more than
    ``tolerance`` after ``max_iterations``.
    """
    work_root(spark)  # makes sure a checkpoint folder is set
    if nodes is None:
        nodes = edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node")))
    nodes = nodes.select("node").distinct().checkpoint()
    n = nodes.count()
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = (
        edges.join(out_weight, "src")
        .select("src", "dst", (F.col("weight") / F.col("out_w")).alias("p"))
        .checkpoint()
    )
    has_out = out_weight.select(F.col("src").alias("node"), F.lit(True).alias("has_out"))
    ranks = nodes.select("node", F.lit(1.0 / n).alias("rank"))
    ranks = ranks.join(has_out, "node", "left").fillna(False, ["has_out"]).checkpoint()

    for i in range(1, max_iterations + 1):
        dangling = ranks.where(~F.col("has_out")).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        contrib = (
            links.join(ranks.select(F.col("node").alias("src"), "rank"), "src")
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("c"))
        )
        new = ranks.join(contrib, ranks["node"] == contrib["dst"], "left").select(
            "node",
            "has_out",
            (
                F.lit((1.0 - damping) / n)
                + F.lit(damping) * (F.coalesce(F.col("c"), F.lit(0.0)) + dangling / F.lit(float(n)))
            ).alias("rank"),
            F.col("rank").alias("old"),
        )
        if i % check_every == 0 or i == max_iterations:
            new = new.checkpoint()
            moved = new.agg(F.max(F.try_divide(F.abs(F.col("rank") - F.col("old")), F.col("rank")))).first()[0]
            ranks = new.drop("old")
            if moved is None or moved < tolerance:
                return ranks.select("node", "rank")
        else:
            ranks = new.drop("old")
    raise RuntimeError(f"ranks still moved by {moved} after {max_iterations} iterations")
