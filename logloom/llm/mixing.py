"""Mix sources to target weights by Efraimidis-Spirakis sampling, in DataFrame operations only.

Every source has a token target. The complete epochs that fit in it take each of its documents
once per epoch. The rest of the target is a weighted sample without replacement: a document of
weight ``w`` gets the exponential key ``-ln(u) / w``, where ``u`` comes from a hash of the row,
and documents are taken in ascending order of their keys until the rest is filled.

A source may hold a third of the corpus, so its documents are never sorted in one task. Keys are
first summed in narrow bins; only the bin in which the target is reached is sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.llm.storage import stored

#: Bins per unit of a key's logarithm. Whatever the weights, a bin gets about a ten-thousandth of a source or less.
BINS = 1 << 12


def key_bin(key: Column) -> Column:
    return F.floor(F.log(key) * BINS)


def word_count(text: Column) -> Column:
    """Words of the text, split at ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long"), F.lit(0).cast("long"))


def plain_share(text: Column) -> Column:
    """A document's quality weight: the share of its characters that are not markup symbols, 0.05 at least."""
    symbols = F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))
    return F.coalesce(F.greatest(F.lit(0.05), 1 - symbols / F.nullif(F.length(text), F.lit(0))), F.lit(1.0))


def targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Token target of each source in ``sizes`` (source, source_size).

    Sources in code-point order, null last, take the ``weights`` in turn and share ``share`` times
    all tokens by them. No target exceeds ``most`` times its source's size; what is over goes to the
    other sources by weight. That level is found in one pass: sources ordered by size per weight
    reach their limit in that order. Works on one row per source.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    by_limit = Window.orderBy("_limit_at", F.col("source").asc_nulls_last())
    before, after = by_limit.rowsBetween(Window.unboundedPreceding, -1), by_limit.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    return (
        sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int")))
        .withColumn("_limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("_limit_at", F.col("_limit") / F.col("_weight"))
        .withColumn("_left", F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum("_limit").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(after))
        .withColumn("_level", F.max(F.when(F.col("_level") <= F.col("_limit_at"), F.col("_level"))).over(everything))
        .withColumn("target", F.least("_limit", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_limit"))))
        .select("source", "source_size", "target")
    )


def mix_sources(
    docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, seed: int = 7, quality: Column | None = None
) -> DataFrame:
    """``docs`` with how often the mix takes each document.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns pass through, except that columns
    of the new names are replaced. Adds ``size`` (words), ``source_size``, ``target`` (of its source),
    ``copies`` and ``taken`` (size times copies). ``quality`` weighs documents; by default the share of
    plain characters. A null source is a source of its own. Empty documents have size 0 and are taken with
    their epoch. Rows that are equal in id and text share a key and are taken together. A rerun gives
    the same rows.
    """
    added = ["size", "source_size", "target", "copies", "taken"]
    docs = docs.drop(*added)
    weight = plain_share(F.col("text")) if quality is None else quality
    u = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12).cast("double") + 0.5) * 2.0**-52
    keyed = lambda df: df.withColumn("size", word_count(F.col("text"))).withColumn("_mix_key", -F.log(u) / weight)
    narrow = stored(keyed(docs).select("source", "size", F.col("_mix_key").alias("_key")), "mix-keys")
    sizes = narrow.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = stored(
        targets(sizes, weights, share, most)
        .withColumn("_epochs", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)))
        .withColumn("_rest", F.col("target") - F.col("_epochs") * F.col("source_size")),
        "mix-targets",
    )
    same = lambda a, b: F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))
    binned = narrow.withColumn("_bin", key_bin(F.col("_key")))
    in_order = Window.partitionBy("source").orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    reached = stored(
        binned.groupBy("source", "_bin").agg(F.sum("size").alias("_in_bin"))
        .withColumn("_before", F.coalesce(F.sum("_in_bin").over(in_order), F.lit(0)))
        .alias("b").join(plan.alias("p"), same("b", "p"))
        .where((F.col("_before") < F.col("_rest")) & (F.col("_before") + F.col("_in_bin") >= F.col("_rest")))
        .select("b.source", "_bin", "_before", "_rest"),
        "mix-last-bins",
    )
    by_key = Window.partitionBy("source").orderBy("_key").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = (
        binned.alias("n").join(reached.alias("r"), same("n", "r") & (F.col("n._bin") == F.col("r._bin")))
        .groupBy("n.source", "_key", "_before", "_rest").agg(F.sum("size").alias("size"))
        .withColumn("_upto", F.col("_before") + F.sum("size").over(by_key))
        # the document that crosses the target is taken if the sum then ends nearer to it
        .where(F.col("_upto") - F.col("size") / 2 <= F.col("_rest"))
        .groupBy("source").agg(F.max("_key").alias("_last"))
    )
    plan = stored(
        plan.alias("p").join(reached.alias("r"), same("p", "r"), "left").join(last.alias("l"), same("p", "l"), "left")
        .select(
            F.col("p.source").alias("_mix_source"), "source_size", "target", F.col("_epochs").alias("_mix_epochs"),
            F.col("_bin").alias("_mix_bin"), F.coalesce("_last", F.lit(-1.0)).alias("_mix_last"),
        ),
        "mix-plan",
    )
    own = key_bin(F.col("_mix_key"))
    sampled = (own < F.col("_mix_bin")) | ((own == F.col("_mix_bin")) & (F.col("_mix_key") <= F.col("_mix_last")))
    return (
        keyed(docs).join(plan, F.col("source").eqNullSafe(F.col("_mix_source")))
        .withColumn("copies", F.col("_mix_epochs") + F.coalesce(sampled, F.lit(False)).cast("long"))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*docs.columns, *added)
    )


def source_mix(spark, sf_dir: str) -> DataFrame:
    """How many words of each document a mix of 150% of the corpus takes, sources weighing 3, 1, 2 in turn."""
    mixed = mix_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")
