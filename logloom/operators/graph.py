"""Link ranking over the internal referrer graph (PageRank by power iteration).

Each step is one join of the ranks with the normalised out-links, aggregated by
target.  Ranks are checkpointed to the session's checkpoint folder after every step:
the lineage stays one step deep, each step reads the previous ranks once, and the loop
survives lost executors.  After each step one small aggregate over the checkpointed
ranks gives two scalars: the total absolute change (the stopping test) and the rank
held by nodes without out-links, which the next step spreads uniformly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import work_root


def pagerank(spark: SparkSession, edges: DataFrame, damping: float = 0.85, tol: float = 1e-12,
             max_iter: int = 5000) -> DataFrame:
    """``edges(src, dst, weight)`` -> ``(node, rank)``; ranks sum to 1.

    Uniform teleport over nodes; out-links followed in proportion to weight; nodes
    without out-links spread their rank uniformly.  Stops when the ranks change by less
    than ``tol`` in total between two steps; raises if ``max_iter`` steps don't get there.
    """
    work_root(spark)  # makes sure a checkpoint folder is registered
    out = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    nodes = (
        edges.select(F.col("src").alias("node")).union(edges.select(F.col("dst").alias("node"))).distinct()
        .join(out.withColumnRenamed("src", "node"), "node", "left")
        .select("node", F.col("out_w").isNull().alias("dangling"))
        .checkpoint()
    )
    n = nodes.count()
    if n == 0:
        return nodes.select("node", F.lit(0.0).alias("rank"))
    links = edges.join(out, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share")).checkpoint()
    teleport = (1.0 - damping) / n

    ranks = nodes.select("node", "dangling", F.lit(1.0 / n).alias("rank")).checkpoint()
    dangling_mass = ranks.where("dangling").select(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_iter):
        contrib = (
            ranks.join(links, ranks.node == links.src)
            .groupBy(F.col("dst").alias("node"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("c"))
        )
        base = teleport + damping * dangling_mass / n
        new = (
            ranks.select("node", "dangling", F.col("rank").alias("old"))
            .join(contrib, "node", "left")
            .select("node", "dangling", "old",
                    (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"))
            .checkpoint()
        )
        change, dangling_mass = new.select(
            F.sum(F.abs(F.col("rank") - F.col("old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new.select("node", "dangling", "rank")
        if change < tol:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks still change by {change} after {max_iter} steps")
