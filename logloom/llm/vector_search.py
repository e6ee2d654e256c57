"""Exact nearest neighbours by inner product, from a KD-tree in each shard of the vectors.

A shard's tree splits at medians of its widest side until its leaves are small, and keeps each leaf's tight
bounding box. A box bounds the score that any vector in it can reach with a query. Queries visit leaves
from the best bound down and stop where the bound falls below their k-th score. Each block of queries
first searches one shard; the k-th scores found there go along to all the others.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import stored

SHARD_ROWS, QUERY_ROWS, LEAF_ROWS = 8192, 8192, 256  # each shard goes to every block of queries, so these are large too


def leaves(vectors: np.ndarray, rows: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf of a KD-tree over ``rows``."""
    if len(rows) <= LEAF_ROWS:
        return [rows]
    own = vectors[rows]
    side = int((own.max(axis=0) - own.min(axis=0)).argmax())
    halves = np.argpartition(own[:, side], len(rows) // 2)
    return leaves(vectors, rows[halves[: len(rows) // 2]]) + leaves(vectors, rows[halves[len(rows) // 2 :]])


def search(tree: dict, queries: dict, k: int) -> dict[str, np.ndarray]:
    """The best ``k`` of the tree's vectors for each query, fewer where its ``bound`` rules them out."""
    width = max(tree["vectors"].shape[1], queries["vectors"].shape[1])
    x, q = (np.pad(v["vectors"], ((0, 0), (0, width - v["vectors"].shape[1]))) for v in (tree, queries))
    if float(np.abs(x).max(initial=0)) * float(np.abs(q).max(initial=0)) * max(1, width) < 2**53:
        x, q = x.astype(np.float64), q.astype(np.float64)  # whole numbers, so still exact, and much faster
    cuts = np.concatenate([[0], np.cumsum(tree["leaves"])])
    low, high = np.minimum.reduceat(x, cuts[:-1]), np.maximum.reduceat(x, cuts[:-1])
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    kth = queries["bound"].astype(x.dtype)
    best = np.zeros((4, 0), dtype=np.int64)  # query, score, vector's id and row
    for turn in order.T:
        active = np.flatnonzero(bounds[np.arange(len(q)), turn] >= kth)
        if not len(active):
            break
        found = [best]
        for leaf in np.unique(turn[active]):
            own, a, b = active[turn[active] == leaf], cuts[leaf], cuts[leaf + 1]
            scores = q[own] @ x[a:b].T
            at, hit = np.nonzero((scores >= kth[own, None]) & (queries["row"][own, None] != tree["row"][a:b]))
            found.append(np.stack([own[at], scores[at, hit].astype(np.int64), tree["id"][a + hit], tree["row"][a + hit]]))
        best = np.concatenate(found, axis=1)
        best = best[:, np.lexsort((best[3], best[2], -best[1], best[0]))]
        first = np.searchsorted(best[0], np.arange(len(q)))
        rank = np.arange(best.shape[1]) - first[best[0]]
        best, rank = best[:, rank < k], rank[rank < k]
        last = rank == k - 1
        kth[best[0, last]] = np.maximum(kth[best[0, last]], best[1, last].astype(x.dtype))
    return dict(zip(("query", "score", "vec_id", "row"), best))


def _gathered(df: DataFrame, group: str, tree: bool) -> DataFrame:
    """One row for each group: its ids, rows and vectors as arrays; for a tree in order of its leaves."""

    def gather(table: pa.Table) -> pa.Table:
        lists = table.column("vector").combine_chunks()
        sizes = np.array(lists.value_lengths())
        vectors = np.zeros((len(sizes), int(sizes.max(initial=0))), dtype=np.int64)
        vectors[np.arange(vectors.shape[1]) < sizes[:, None]] = np.array(lists.flatten())
        parts = leaves(vectors, np.arange(len(sizes))) if tree else [np.arange(len(sizes))]
        order = np.concatenate(parts)
        kind = np.min_scalar_type(-int(np.abs(vectors).max(initial=1)) - 1)
        return pa.table({
            group: table.column(group)[:1], "id": pa.array([np.array(table.column("id"))[order].tobytes()]),
            "row": pa.array([np.array(table.column("row"))[order].tobytes()]), "kind": pa.array([kind.str]),
            "vectors": pa.array([vectors[order].astype(kind).tobytes()]), "leaves": pa.array([[len(p) for p in parts]], pa.list_(pa.int64())),
        })

    return df.groupBy(group).applyInArrow(gather, f"{group} long, id binary, row binary, kind string, vectors binary, leaves array<long>")


def _arrays(row: dict, prefix: str) -> dict:
    ids = np.frombuffer(row[f"{prefix}_id"], dtype=np.int64)
    return {
        "id": ids, "row": np.frombuffer(row[f"{prefix}_row"], dtype=np.int64), "leaves": row[f"{prefix}_leaves"],
        "vectors": np.frombuffer(row[f"{prefix}_vectors"], dtype=row[f"{prefix}_kind"]).astype(np.int64).reshape(len(ids), -1),
    }


def nearest(df: DataFrame, is_query: Column, k: int, vector_id: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` other rows with the highest inner product for each row that ``is_query`` holds for.

    ``vector`` is an array of whole numbers; missing last components count as 0. Returns ``query_id``, ``rank`` from
    1, ``vec_id`` and ``score``; ties go to the smaller id. Rows without an id, without a vector or with a null
    component take no part. Rows that share an id are rows of their own. Fewer than ``k`` other rows: all of them.
    """
    usable = F.col(vector_id).isNotNull() & F.col(vector).isNotNull() & ~F.coalesce(F.exists(vector, lambda x: x.isNull()), F.lit(True))
    rows = df.where(usable).select(
        F.col(vector_id).cast("long").alias("id"), F.col(vector).cast("array<long>").alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks")
    )
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "search-rows")
    n, asking = rows.agg(F.count("*"), F.count_if("asks")).first()
    shards, asked = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(asking / QUERY_ROWS))
    deal = lambda parts: F.pmod(F.xxhash64("row"), F.lit(parts))
    trees = stored(_gathered(rows.withColumn("shard", deal(shards)), "shard", True), "search-trees")
    queries = stored(_gathered(rows.where("asks").withColumn("block", deal(asked)), "block", False), "search-queries")

    def visit(table: pa.Table) -> pa.Table:
        row = table.to_pylist()[0]
        tree, own = _arrays(row, "t"), _arrays(row, "q")
        low = np.iinfo(np.int64).min // 2
        own["bound"] = np.full(len(own["id"]), low)
        if row["bounds"]:
            known = {b["query_row"]: b["kth"] for b in row["bounds"]}
            own["bound"] = np.array([known.get(r, low) for r in own["row"].tolist()], dtype=np.int64)
        found = search(tree, own, k)
        return pa.table({
            "block": pa.array([row["block"]] * len(found["query"]), pa.int64()), "query_row": own["row"][found["query"]], "query_id": own["id"][found["query"]],
            "vec_id": found["vec_id"], "row": found["row"], "score": found["score"],
        })

    named = lambda t, p: t.select(*(F.col(c).alias(f"{p}_{c}" if c not in ("shard", "block") else c) for c in t.columns))
    trees, queries = named(trees, "t"), named(queries, "q")
    home = F.pmod("block", F.lit(shards))
    visited = "block long, query_row long, query_id long, vec_id long, row long, score long"
    # Merge joins: Spark takes blocks to be as small as before they were copied for every shard, and would broadcast them.
    visits = lambda blocks: blocks.hint("merge").join(trees, "shard").groupBy("shard", "block").applyInArrow(visit, visited)
    empty = F.lit(None).cast("array<struct<query_row:long,kth:long>>")
    first = stored(visits(queries.withColumns({"shard": home, "bounds": empty})), "search-first")
    in_order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id", "row")
    bounds = (
        first.withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") == k)
        .groupBy("block").agg(F.collect_list(F.struct("query_row", F.col("score").alias("kth"))).alias("bounds"))  # a block's queries at most
    )
    known = queries.join(bounds.hint("merge"), "block", "left")
    others = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where(F.col("shard") != home)
    rest = visits(others.withColumn("shard", F.col("shard").cast("long")))
    return (
        first.unionByName(rest).withColumn("rank", F.row_number().over(in_order)).where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def similar_vectors(spark, sf_dir: str) -> DataFrame:
    """The 20 most similar vectors to every twentieth one, by whole-number inner product."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False))).select("vec_id", F.transform("embedding", lambda x: F.floor(64 * x)).alias("vector"))
    return nearest(rows, F.col("vec_id") % 20 == 0, 20)
