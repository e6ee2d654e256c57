"""Near-duplicate documents by MinHash signatures in an LSH forest.

Each document's set of word shingles gets ``TREES * WIDTH`` MinHash values. A tree of the forest is an
order of the documents by these values, beginning at its own place. Documents with a common prefix lie
together in it: a region. Where too many share a prefix, they are cut into overlapping regions along the
tree's order, so each document meets those with which it has the longest prefixes in common. Neighbours in
a region are compared by fingerprints of their signatures, and likely pairs are confirmed on the full
shingle sets.

Confirmed links are followed in rounds. The first confirms each document's likeliest partner; later ones
take more partners, but only between groups that no link has joined yet, until none are left. So a
group of many copies costs a few comparisons of sets for each, not one for each pair. The last round
confirms all pairs that are left. After the first round, only pairs that share one of their rarest shingles
count, as every linked pair does, and a pair counts only in the first region that both documents are in. So large
groups of loose copies don't bring every pair of them, or one pair from every tree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.operators.components import components
from logloom.llm.storage import stored
from logloom.llm.text import column_blocks, shingle_sets

TREES, WIDTH = 24, 10
#: Length of the common prefix, and the documents that may share it before the tree's order cuts them into regions.
DEPTH, REGION = 3, 256
#: Rows of whole regions that are compared at a time.
COMPARED = 2048
#: MinHash values, one byte each, by which neighbours are compared, and how far below the wanted similarity their estimate may be: one pair in five million at 80 percent is further.
FINGERPRINT, MARGIN = TREES * WIDTH, 0.14
#: Partners of a document that each round confirms; the last round confirms all that are left.
ROUNDS = (1, 4, None)
_FACTORS = np.random.default_rng(17).integers(1, 1 << 63, TREES * WIDTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """16 bits of every MinHash value of each set; the sets aren't empty."""
    if not sets:
        return np.zeros((0, len(_FACTORS)), dtype="<u2")
    values, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    out, held = np.empty((len(_FACTORS), len(sets)), dtype=np.uint64), np.empty_like(values)
    for k, factor in enumerate(_FACTORS):
        np.multiply(values, factor, out=held)
        np.minimum.reduceat(held, starts, out=out[k])
    out = (out ^ (out >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)
    return (out.T >> np.uint64(48)).astype("<u2")


def sketches(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id``, ``n_shingles``, a ``key`` of the shingle set and its ``signature``; the last two are null without words."""

    @F.arrow_udf("struct<n:long,key:binary,signature:binary>")
    def sketch(text: pa.Array) -> pa.Array:
        counts, keys, found = [], [], []
        for part in column_blocks(text):
            sets = shingle_sets(part, words)
            signed = iter(signatures([s for s in sets if len(s)]))
            counts += map(len, sets)
            keys += [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets]
            found += [next(signed).tobytes() if len(s) else None for s in sets]
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(keys, pa.binary()), pa.array(found, pa.binary())], names=["n", "key", "signature"])

    return docs.select(F.col("doc_id").cast("long"), sketch("text").alias("s")).select("doc_id", F.col("s.n").alias("n_shingles"), "s.key", "s.signature")


def regions(nodes: DataFrame) -> DataFrame:
    """``node`` and ``region`` of every document that shares a prefix with another, for all trees.

    Up to ``REGION`` documents with a common prefix are one region. Larger groups are taken in the tree's order, where
    each document shares a region with at least ``REGION`` documents before it and as many after it.
    """
    turned = F.concat("signature", "signature").substr(F.col("tree") * 2 * WIDTH + 1, F.lit(2 * TREES * WIDTH))
    rows = nodes.select("node", "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))).alias("tree"))
    keyed = rows.select("node", "tree", F.xxhash64("tree", turned.substr(1, 2 * DEPTH)).alias("region"))
    shared = stored(keyed.join(keyed.groupBy("region").count().where("count > 1"), "region"), "regions")
    small = shared.where(F.col("count") <= REGION).select("node", "region")
    dense = shared.where(F.col("count") > REGION).select("node", "tree")
    if dense.isEmpty():
        return small
    placed = dense.join(nodes.select("node", "signature"), "node").select("node", "tree", turned.alias("turned"))
    placed = placed.repartitionByRange("tree", "turned", "node").sortWithinPartitions("tree", "turned", "node")
    # the id holds the partition above 33 bits, and the row's place there below
    placed = stored(placed.select("node", F.monotonically_increasing_id().alias("id")), "tree-order")
    placed = placed.select("node", F.shiftright("id", 33).alias("part"), F.col("id").bitwiseAND((1 << 33) - 1).alias("place"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    before = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    block = F.floor((F.col("place") + F.col("before")) / REGION)
    cut = placed.join(F.broadcast(before), "part").select("node", F.explode(F.array(block, block + 1)).alias("block"))
    return small.union(cut.select("node", F.xxhash64("block")))


def likely_pairs(members: DataFrame, partners: int | None, percent: int) -> DataFrame:
    """Pairs a < b of a region, of different groups, whose fingerprints look similar enough.

    Each document brings its best ``partners``, or all of them for None. Where ``members`` have their ``rare`` shingles, pairs
    that share none of these are left out before that.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in _with_end(batches):
            held = [b for b in (rest, batch) if b is not None and b.num_rows]
            if not held:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            region = np.array(table.column("region"))
            # the last region may go on in the next batch
            end = len(region) if batch is None else int(np.searchsorted(region, region[-1]))
            rest = table.slice(end).to_batches()[0] if end < len(region) else None
            starts = np.append(np.unique(region[:end], return_index=True)[1], end)
            cuts = np.unique(starts[np.searchsorted(starts, np.arange(0, end + COMPARED, COMPARED).clip(max=end))])
            for first, last in zip(cuts, cuts[1:]):
                yield from _compared(table.slice(first, last - first), percent, partners)

    rare = [c for c in ("own", "rare") if c in members.columns]
    pairs = (
        members.repartition("region").sortWithinPartitions("region", "signature", "node")
        .select("region", "node", "label", "n_shingles", "regions", F.substring("signature", 1, 2 * FINGERPRINT).alias("signature"), *rare)
        .mapInArrow(compare, "a long, b long, likeness double").distinct()
    )
    if partners is None:
        return pairs.select("a", "b")
    both = pairs.union(pairs.select("b", "a", "likeness"))
    best = Window.partitionBy("a").orderBy(F.desc("likeness"), "b")
    chosen = both.withColumn("n", F.row_number().over(best)).where(F.col("n") <= partners)
    return chosen.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def _compared(table: pa.Table, percent: int, partners: int | None) -> Iterator[pa.RecordBatch]:
    """The likeliest ``partners`` of each row in whole regions, or all likely ones. A pair counts only in the first of the regions that it shares."""
    region, node, label, n = (np.array(table.column(c)) for c in ("region", "node", "label", "n_shingles"))
    marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), dtype=np.uint8).reshape(len(node), -1)[:, ::2]
    marks = np.ascontiguousarray(marks)
    met, lists = _overlap(table.column("regions")), table.column("regions").combine_chunks()
    of = np.repeat(np.arange(len(node)), np.array(lists.value_lengths()))
    earlier = np.bincount(of, np.array(lists.flatten()) < region[of], len(node)).astype(np.int64)
    if "rare" in table.column_names:
        own, share = np.array(table.column("own")), _overlap(table.column("rare"))
    rows, others, likeness = [], [], []
    for lag in range(1, len(node)):
        at = np.flatnonzero(region[lag:] == region[:-lag])
        if not len(at):
            break
        to = at + lag
        near = (label[at] != label[to]) & (node[at] != node[to]) & (100 * np.minimum(n[at], n[to]) >= percent * np.maximum(n[at], n[to]))
        at, to = at[near], to[near]
        for k in range(0, len(at), 1 << 16):
            a, b = at[k : k + (1 << 16)], to[k : k + (1 << 16)]
            like = (marks[a] == marks[b]).mean(axis=1)
            good = like >= percent / 100 - MARGIN
            a, b, like = a[good], b[good], like[good]
            if "rare" in table.column_names:
                before = -(-percent * (n[a] + n[b]) // (100 + percent)) - 1
                good = share(a, b, n[a] - before - own[a], n[b] - before - own[b])
                a, b, like = a[good], b[good], like[good]
            rows += [a, b]
            others += [b, a]
            likeness += [like] * 2
    if not rows:
        return
    row, other, like = map(np.concatenate, (rows, others, likeness))
    order = np.lexsort((node[other], -like, row))
    row, other, like = row[order], other[order], like[order]
    best = np.arange(len(row)) - np.searchsorted(row, row) < (len(row) if partners is None else partners)
    row, other, like = row[best], other[best], like[best]
    # the best partners of all regions are among the best in every region that they share
    new = ~met(row, other, earlier[row], earlier[other])
    a, b, like = node[row[new]], node[other[new]], like[new]
    once = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)]), axis=1, return_index=True)[1]
    a, b, like = a[once], b[once], like[once]
    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(a, b)), pa.array(np.maximum(a, b)), pa.array(like)], names=["a", "b", "likeness"])


def _overlap(column: pa.ChunkedArray) -> Callable[..., np.ndarray]:
    """For a column of lists: tells for pairs of rows whether the first ``n`` values of one list and the first ``m`` of the other have any in common."""
    lists = column.combine_chunks()
    lengths = np.array(lists.value_lengths())
    starts, (codes, found) = np.cumsum(lengths) - lengths, np.unique(np.array(lists.flatten()), return_inverse=True)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    keys, place = rows * len(codes) + found, np.arange(len(rows)) - starts[rows]
    order = np.argsort(keys)
    keys, place = keys[order], place[order]

    def overlap(a: np.ndarray, b: np.ndarray, n: np.ndarray, m: np.ndarray) -> np.ndarray:
        n, m = np.clip(n, 0, lengths[a]), np.clip(m, 0, lengths[b])
        found_one, rest = np.zeros(len(a), dtype=bool), np.flatnonzero((n > 0) & (m > 0))
        for part in np.array_split(rest, len(rest) // 4096 + 1) if len(rest) else ():
            pair = np.repeat(part, n[part])
            step = np.arange(len(pair)) - np.repeat(np.cumsum(n[part]) - n[part], n[part])
            wanted = b[pair] * len(codes) + found[starts[a[pair]] + step]
            at = np.searchsorted(keys, wanted).clip(max=len(keys) - 1)
            found_one[pair[(keys[at] == wanted) & (place[at] < m[pair])]] = True
        return found_one

    return overlap


def rare_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """The rarest shingles of every ``node``, which it must share some of with whatever is ``percent`` percent alike.

    Linked sets of n and m shingles have at least ``percent * (n + m) / (100 + percent)`` in common. So in any order
    that both follow, one of these is among the first of each set, where only the others could stand before it. With
    rare shingles first, loose copies of one text begin with what each has of its own, and share none of that.

    ``sets`` holds the ``shingles`` of every node. Returns ``n`` (all of them), ``own`` (how many no other set has; these stand
    first) and ``rare``, those that follow. What is rare is counted in ``sets``.
    """

    @F.arrow_udf("array<long>")
    def values(shingles: pa.Array) -> pa.Array:
        own = [np.frombuffer(s.as_buffer(), dtype=np.int64) for s in shingles]
        return pa.ListArray.from_arrays(np.cumsum([0, *map(len, own)], dtype=np.int32), np.concatenate([*own, np.zeros(0, dtype=np.int64)]))

    rows = stored(sets.dropDuplicates(["node"]).select("node", F.explode(values("shingles")).alias("shingle")), "set-shingles")
    counted = rows.join(rows.groupBy("shingle").count(), "shingle")
    shared = F.when(F.col("count") > 1, F.struct("count", "shingle"))
    ranked = counted.groupBy("node").agg(F.count("*").alias("n"), F.array_sort(F.collect_list(shared)).alias("all"))
    # similar sets differ in size by no more than the similarity allows, so no partner needs a longer part
    longest = F.floor(F.col("n") * (100 - percent) / 100) + 1
    own = F.col("n") - F.size("all")
    rare = F.slice("all.shingle", 1, F.greatest(longest - own, F.lit(0)).cast("int"))
    return stored(ranked.select("node", "n", own.alias("own"), rare.alias("rare")), "rare-shingles")


def possible_links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``pairs`` that share one of their rarest shingles; no other can be ``percent`` percent alike.

    ``sets`` holds the ``shingles`` of every ``node``.
    """
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    rare = rare_shingles(sets.join(wanted, "node", "left_semi"), percent)
    both = pairs.join(rare.toDF("a", "n", "own_a", "x"), "a").join(rare.toDF("b", "m", "own_b", "y"), "b")
    common = F.ceil(percent * (F.col("n") + F.col("m")) / (100 + percent))
    first = lambda shingles, n, own: F.slice(shingles, 1, F.greatest(F.col(n) - common + 1 - F.col(own), F.lit(0)).cast("int"))
    return both.where(F.arrays_overlap(first("x", "n", "own_a"), first("y", "m", "own_b"))).select("a", "b")


def _between_groups(members: DataFrame, labels: DataFrame) -> DataFrame:
    """The ``members`` of regions in which more than one group meets, with their group's ``label``."""
    own = members.join(labels, "node", "left").select("node", "region", F.coalesce("root", "node").alias("label"))
    split = own.groupBy("region").agg(F.min("label").alias("l"), F.max("label").alias("m")).where("l != m")
    return own.join(split.select("region"), "region")


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` (smallest id linked with it, directly or not) and ``kept`` (whether that is its own).

    Links join documents whose sets of ``words``-word shingles, A-Z lower-cased, share ``percent`` percent of
    their union. A text of fewer words has its whole sequence as one shingle; one without words links with
    nothing. Rows that share an id are one document. Rows without an id link with nothing and are kept,
    with a null component. Other columns are left out.
    """
    found = stored(sketches(docs, words), "sketches")
    sets = found.where("doc_id is not null and key is not null").groupBy("key").agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature"), F.first("n_shingles").alias("n_shingles")
    )
    nodes = stored(sets, "shingle-sets")
    members = stored(regions(nodes), "region-members")
    met = stored(members.groupBy("node").agg(F.sort_array(F.collect_set("region")).alias("regions")), "regions-by-node")

    @F.arrow_udf("struct<key:binary,shingles:binary>")
    def full_set(text: pa.Array) -> pa.Array:
        own = [s.tobytes() for part in column_blocks(text) for s in shingle_sets(part, words)]
        return pa.StructArray.from_arrays([pa.array([hashlib.blake2b(s, digest_size=16).digest() for s in own], pa.binary()), pa.array(own, pa.binary())], names=["key", "shingles"])

    full_set = full_set.asNondeterministic()  # else it runs before the join, on every document

    @F.arrow_udf("boolean")
    def linked(a: pa.Array, b: pa.Array) -> pa.Array:
        out = []
        for x, y in zip(a, b):
            x, y = np.frombuffer(x.as_buffer(), dtype=np.uint64), np.frombuffer(y.as_buffer(), dtype=np.uint64)
            both = np.sort(np.concatenate([x, y]), kind="stable")
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())

    def full_sets(pairs: DataFrame) -> DataFrame:
        wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct().join(nodes.select("node", "key"), "node")
        texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(wanted, "node")
        return stored(texts.withColumn("s", full_set("text")).where("s.key = key").select("node", "s.shingles"), "full-sets")

    tried, labels, full, rare = None, None, None, None
    for partners in ROUNDS:
        if labels is None:
            own = members.withColumn("label", F.col("node"))
        else:
            own = _between_groups(members if rare is not None else members.join(full, "node", "left_semi"), labels)
            if rare is None:
                members = stored(own.select("node", "region"), "region-rest")
                rare = rare_shingles(full.join(members, "node", "left_semi"), percent).where("size(rare) > 0")
            own = own.join(rare.drop("n"), "node")
        own = own.join(nodes.join(met, "node"), "node")
        pairs = likely_pairs(own, partners, percent)
        pairs = stored(pairs if tried is None else pairs.join(tried, ["a", "b"], "left_anti"), "likely-pairs")
        if pairs.isEmpty():
            break
        # every document with a likely partner is in the first round's pairs
        full = full_sets(pairs) if full is None else full
        if partners is None:  # as many as there are between groups of loose copies
            pairs = possible_links(pairs, full, percent)
        both = pairs.join(full.toDF("a", "x"), "a").join(full.toDF("b", "y"), "b").withColumn("linked", linked("x", "y"))
        checked = stored(both.groupBy("a", "b").agg(F.max("linked").alias("linked")), "checked-pairs")
        tried = checked if tried is None else tried.union(checked)
        links = checked.where("linked").select("a", "b")
        # groups found so far are stars already; only the new links between them are left to follow
        labels = components(links if labels is None else links.union(labels))
    roots = nodes.select("key", "node") if labels is None else nodes.join(labels, "node", "left").select("key", F.coalesce("root", "node").alias("node"))
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("node", "doc_id"))
    return (
        found.select("doc_id", "n_shingles", "key").join(roots, "key", "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def without_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates: the one with the smallest id. Of rows that share its id, one."""
    found = stored(near_duplicates(docs, words, percent), "near-duplicates")
    kept = found.where("doc_id is not null").groupBy("doc_id").agg(F.min("kept").alias("kept")).where("kept").select("doc_id")
    # a merge join leaves the texts in order of their ids, so that they are shuffled once only
    once = docs.where("doc_id is not null").join(kept.hint("merge"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.where("doc_id is null").unionByName(once).select(*docs.columns)


def document_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the corpus, by four-word shingles and a similarity of 80 percent."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), words=4)
