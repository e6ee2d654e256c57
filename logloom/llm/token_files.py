"""Token files: every id in the fewest bits that hold the vocabulary, in blocks that can be read alone.

A file set is a folder with two tables. ``blocks`` has one row per block of whole documents:
``part`` and ``number`` order the blocks, ``first_id`` and ``last_id`` bound the document ids,
``ids`` lists them, ``starts`` holds each document's first token in the block and the end, ``bits`` is
the width and ``payload`` the packed ids, lowest bit first. Token ``i`` begins at bit ``i * bits``, so numpy
unpacks any range at once. ``parts`` has the number of tokens before each part.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logloom.llm.text import blocks
from logloom.llm.tokens import ENCODED_BYTES, encoder, tokenizer_file
from logloom.session import run_folder

#: Tokens after which a block ends; a longer document is a block of its own.
BLOCK_TOKENS = 1 << 16

BLOCKS = (
    "part int, number long, first_id long, last_id long, ids array<long>, starts array<long>, bits int, payload binary"
)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Unsigned 32-bit ids, ``bits`` wide each."""
    return np.packbits(np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")[:, :bits], bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, first: int, end: int) -> np.ndarray:
    """Ids ``first:end`` of a packed block."""
    at = np.arange(first, end, dtype=np.int64) * bits
    data = np.frombuffer(payload, dtype=np.uint8)
    data, at = data[first * bits // 8 :][: (end - first) * bits // 8 + 2], at - first * bits // 8 * 8
    data = np.concatenate([data, np.zeros(5, dtype=np.uint8)]).astype(np.uint64)
    value = sum(data[(at >> 3) + k] << np.uint64(8 * k) for k in range((bits + 14) // 8))
    return ((value >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 2) -> None:
    """Encode the whole ``text`` of every row, add ``end_id``, and write a file set in order of ``doc_id``.

    Null ids come first; rows of one id stay together, in an order set by their text. A null or empty text
    holds only ``end_id``. An empty table makes an empty file set. Other columns are left out.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, part, number = encoder(tokenizer), TaskContext.get().partitionId(), 0
        end = np.array([end_id], dtype="<u4").tobytes()
        bits, held, tokens = max(own.bits, end_id.bit_length()), [], 0

        def block() -> pa.RecordBatch:
            starts = np.cumsum([0, *(len(x) // 4 for _, x in held)])
            known = [i for i, _ in held if i is not None]
            row = {
                "part": part, "number": number, "first_id": min(known, default=None), "last_id": max(known, default=None),
                "ids": [i for i, _ in held], "starts": starts.tolist(), "bits": bits,
                "payload": pack(np.frombuffer(b"".join(x for _, x in held), dtype="<u4"), bits),
            }
            return pa.RecordBatch.from_pylist([row], schema=_BLOCKS)

        for batch in blocks(batches, "text", ENCODED_BYTES):
            for doc_id, ids in zip(batch.column("doc_id").to_pylist(), own.encode(batch.column("text"))):
                held.append((doc_id, ids + end))
                tokens += len(ids) // 4 + 1
                if tokens >= BLOCK_TOKENS:
                    yield block()
                    held, tokens, number = [], 0, number + 1
        if held:
            yield block()

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    docs = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange(*order).sortWithinPartitions(*order)
    docs.mapInArrow(encode, BLOCKS).write.parquet(f"{path}/blocks")
    sizes = docs.sparkSession.read.schema(BLOCKS).parquet(f"{path}/blocks").groupBy("part").agg(F.sum(F.element_at("starts", -1)).alias("n"))
    before = F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))  # one row per part
    sizes.select("part", F.coalesce(before, F.lit(0)).alias("tokens_before")).write.parquet(f"{path}/parts")


_BLOCKS = pa.schema([
    ("part", pa.int32()), ("number", pa.int64()), ("first_id", pa.int64()), ("last_id", pa.int64()),
    ("ids", pa.list_(pa.int64())), ("starts", pa.list_(pa.int64())), ("bits", pa.int32()), ("payload", pa.binary()),
])


def read_token_files(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids`` (little-endian 32-bit) of each document.

    With ``doc_ids`` only blocks that can hold one of them are read.
    """
    wanted = None if doc_ids is None else sorted(set(doc_ids))
    held = spark.read.schema(BLOCKS).parquet(f"{path}/blocks")
    if wanted is not None:
        held = held.where((F.col("last_id") >= min(wanted, default=0)) & (F.col("first_id") <= max(wanted, default=-1)))
    # tokens of a part's earlier blocks, from its few narrow rows per part
    earlier = Window.partitionBy("part").orderBy("number").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        spark.read.schema(BLOCKS).parquet(f"{path}/blocks").select("part", "number", F.element_at("starts", -1).alias("n"))
        .withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
        .join(spark.read.schema("part int, tokens_before long").parquet(f"{path}/parts"), "part")
        .select("part", "number", (F.col("before") + F.col("tokens_before")).alias("start"))
    )

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                at = [a for a, doc_id in enumerate(row["ids"]) if wanted is None or doc_id in wanted]
                if at:
                    cuts = row["starts"]
                    ids = unpack(row["payload"], row["bits"], cuts[at[0]], cuts[at[-1] + 1])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([row["part"]] * len(at), pa.int32()), pa.array([row["number"]] * len(at), pa.int64()),
                            pa.array([row["ids"][a] for a in at], pa.int64()), pa.array([cuts[a] for a in at], pa.int64()),
                            pa.array([cuts[a + 1] - cuts[a] for a in at], pa.int64()),
                            pa.array([ids[cuts[a] - cuts[at[0]] : cuts[a + 1] - cuts[at[0]]].tobytes() for a in at], pa.binary()),
                        ],
                        names=["part", "number", "doc_id", "own_start", "n_tokens", "ids"],
                    )

    documents = held.mapInArrow(decode, "part int, number long, doc_id long, own_start long, n_tokens long, ids binary")
    return documents.withColumn("ids_crc32", F.crc32("ids")).join(starts, ["part", "number"]).select(
        "doc_id", (F.col("start") + F.col("own_start")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )


def token_file_index(spark, sf_dir: str) -> DataFrame:
    """Place, length and checksum of every document in token files written for the whole corpus."""
    path = run_folder(spark, "token-files")
    write_token_files(spark.read.parquet(f"{sf_dir}/documents.parquet"), path, tokenizer_file())
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", "ids_crc32")
