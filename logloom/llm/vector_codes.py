"""Short codes for vectors: each part of a vector is replaced by the nearest entry of a small codebook.

Codebooks are fitted by Lloyd's rounds over every vector. A part remembers its entry and their exact squared
distance. While that entry stays where it was, no other unmoved entry can come closer, so the part is compared with
the moved entries only; a part whose own entry moved is compared with all of them. Vectors hold whole numbers, so
all distances and means are exact and runs agree whatever the partitions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import free_name, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components beyond this size count as this size, so that squared distances fit in 64 bits.
LARGEST = 1 << 26
#: Vectors that are compared at a time; their distances to one part's entries are in memory.
BLOCK_ROWS = 8192
_STATE = "code binary, distances binary"


def distances(part: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distance of every row of ``part`` to every entry."""
    kind = np.float64 if max(np.abs(part).max(initial=0), np.abs(entries).max(initial=0)) < 1 << 20 else np.int64
    x, c = part.astype(kind), entries.astype(kind)  # whole numbers under 2**53 are exact as floats, and faster
    return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)


def nearest_entries(part: np.ndarray, entries: np.ndarray, code: np.ndarray | None, held: np.ndarray | None,
                    moved: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of every row, the lower index on a tie, and its distance.

    ``code`` and ``held`` are the entries and distances of the last assignment, ``moved`` marks the entries that
    changed since. Without a last assignment all entries are compared.
    """
    if code is None:
        found = distances(part, entries)
        code = found.argmin(axis=1)
        return code, found[np.arange(len(part)), code]
    code, held = code.copy(), held.copy()
    rescan = np.flatnonzero(moved[code])
    if moved.any():
        active, kept = np.flatnonzero(moved), np.flatnonzero(~moved[code])
        found = distances(part[kept], entries[active])
        best = found.argmin(axis=1)
        value, index = found[np.arange(len(kept)), best], active[best]
        closer = (value < held[kept]) | ((value == held[kept]) & (index < code[kept]))
        code[kept[closer]], held[kept[closer]] = index[closer], value[closer]
    if len(rescan):
        code[rescan], held[rescan] = nearest_entries(part[rescan], entries, None, None, moved)
    return code, held


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` whole numbers, zeros behind shorter ones."""
    sizes = np.array(column.value_lengths(), dtype=np.int64)
    out = np.zeros((len(sizes), width), dtype=np.int64)
    out[np.arange(width) < sizes[:, None]] = np.array(column.flatten(), dtype=np.int64)
    return np.clip(out, -LARGEST, LARGEST)


def _split(matrix: np.ndarray, parts: int) -> np.ndarray:
    return matrix.reshape(len(matrix), parts, matrix.shape[1] // parts).transpose(1, 0, 2)


def _assign(rows: DataFrame, vector: str, books: np.ndarray, moved: np.ndarray) -> DataFrame:
    """``rows`` with their codes and distances against ``books`` (part, entry, component)."""
    parts, _, width = books.shape
    assigned = "code" in rows.columns
    schema = rows.schema if assigned else rows.select("*", F.lit(b"").alias("code"), F.lit(b"").alias("distances")).schema

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(at, BLOCK_ROWS)
                own = _split(_matrix(batch.column(vector), parts * width), parts)
                codes, held = np.zeros((parts, batch.num_rows), dtype=np.int64), np.zeros((parts, batch.num_rows), dtype=np.int64)
                if assigned:
                    codes[:] = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint16).reshape(-1, parts).T
                    held[:] = np.frombuffer(b"".join(batch.column("distances").to_pylist()), np.int64).reshape(-1, parts).T
                for p in range(parts):
                    last = (codes[p], held[p]) if assigned else (None, None)
                    codes[p], held[p] = nearest_entries(own[p], books[p], *last, moved[p])
                columns = {n: batch.column(n) for n in batch.schema.names}
                columns["code"] = pa.array([row.tobytes() for row in codes.T.astype(np.uint16)], pa.binary())
                columns["distances"] = pa.array([row.tobytes() for row in np.ascontiguousarray(held.T)], pa.binary())
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return rows.mapInArrow(assign, schema)


def _means(rows: DataFrame, vector: str, books: np.ndarray) -> np.ndarray:
    """Each entry moved to the floored mean of the parts that chose it; unused entries stay."""
    parts, entries, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((parts * entries, width + 1), dtype=np.int64)
        for batch in batches:
            own = _split(_matrix(batch.column(vector), parts * width), parts)
            codes = np.frombuffer(b"".join(batch.column("code").to_pylist()), np.uint16).reshape(-1, parts).T.astype(np.int64)
            for p in range(parts):
                np.add.at(total, p * entries + codes[p], np.pad(own[p], ((0, 0), (0, 1)), constant_values=1))
        used = np.flatnonzero(total[:, -1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used].tolist(), pa.list_(pa.int64()))], names=["entry", "sums"])

    sums = [F.sum(F.col("sums")[k].cast("decimal(38,0)")).alias(f"s{k}") for k in range(width + 1)]
    out = books.reshape(parts * entries, width).copy()
    for entry, *total in rows.select(vector, "code").mapInArrow(add_up, "entry long, sums array<long>").groupBy("entry").agg(*sums).collect():
        out[entry] = [int(t) // int(total[-1]) for t in total[:-1]]  # one row per codebook entry comes back
    return out.reshape(books.shape)


def compress_vectors(df: DataFrame, vector_id: str = "vec_id", vector: str = "vector", parts: int = PARTS,
                     entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """``df`` without ``vector`` but with ``code`` (an index for each part) and ``error``, and the codebooks.

    ``vector`` is an array of whole numbers, cut into ``parts`` equal parts. The ``entries`` rows of the smallest ids
    start the codebooks (part, entry, component). ``error`` is the squared distance between the vector and what
    its code stands for. Rows without a vector or with a null component are left out; rows without an id are coded but
    start no codebook before others. Shorter vectors count as filled up with zeros. Rows that share an id are coded
    one by one. No rows: no codes and codebooks without entries. Columns ``code`` and ``error`` of ``df`` are replaced.
    """
    usable = F.col(vector).isNotNull() & ~F.coalesce(F.exists(vector, lambda x: x.isNull()), F.lit(True))
    own = [c for c in df.columns if c.lower() not in ("code", "error", vector.lower())]
    extra = free_name(df, "others")
    rows = df.where(usable).select(F.struct(*own).alias(extra), F.col(vector).cast("array<long>").alias("vector"))
    first = rows.orderBy(F.col(f"{extra}.{vector_id}").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(1, -(-longest // parts))
    start = _matrix(pa.array([r[0] for r in first], pa.list_(pa.int64())), parts * width)
    books = _split(start, parts)
    moved = np.ones(books.shape[:2], dtype=bool)
    for _ in range(rounds if len(first) else 0):
        rows = stored(_assign(rows, "vector", books, moved), "vector-codes")
        last, books = books, _means(rows, "vector", books)
        moved = (books != last).any(axis=2)
    rows = _assign(rows, "vector", books, moved)

    @F.arrow_udf("struct<code:array<int>,error:long>")
    def read(code: pa.Array, held: pa.Array) -> pa.Array:
        codes = np.frombuffer(b"".join(code.to_pylist()), np.uint16).reshape(-1, parts)
        error = np.frombuffer(b"".join(held.to_pylist()), np.int64).reshape(-1, parts).sum(axis=1)
        return pa.StructArray.from_arrays([pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(error)], names=["code", "error"])

    return rows.select(f"{extra}.*", read("code", "distances").alias("read")).select(*own, "read.*"), books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order of part, entry and place, as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def vector_codes(spark, sf_dir: str) -> DataFrame:
    """The code of every embedding, with its error and that of all embeddings of its label."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").withColumn("embedding", F.col("embedding").cast("array<double>"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(F.coalesce(finite, F.lit(False))).select("vec_id", "label", F.transform("embedding", lambda x: F.floor(256 * x)).alias("vector"))
    coded, books = compress_vectors(rows)
    coded = stored(coded, "vector-errors")
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    text = F.array_join(F.transform("code", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", text.alias("code"), "error", "label_error", F.lit(codebook_digest(books)).alias("codebooks_sha256")
    )
