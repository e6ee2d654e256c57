"""From raw documents to packed training sequences, in stages that each write a table.

Every stage takes the session, the documents that the stage before it kept, and the folder of the raw tables.
All but the last return the columns of ``documents``.

Rows without a text, or with an empty one, have no language and leave in the first stage. Rows that repeat an id leave with the
copies, all but one. Null sources are a source of their own. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.llm import language, mixing, near_duplicates, packing, personal_data
from logloom.llm.storage import free_name, stored
from logloom.llm.tokens import tokenizer_file


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a recognised language, which replaces the given one."""
    return language.keep_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.without_copies(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with personal data replaced by its kind."""
    redacted = personal_data.redact(docs, personal_data.train(docs))
    return redacted.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    mixed = mixing.mix_sources(docs).where("copies > 0")
    return mixed.withColumn(free_name(mixed, "copy"), F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select(*docs.columns)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every piece, with its sequence of 2048 tokens and its place there."""
    return packing.pack_documents(docs, tokenizer_file())


STAGES = [
    ("known_languages", known_languages),
    ("one_of_each_group", one_of_each_group),
    ("without_personal_data", without_personal_data),
    ("mixed_sources", mixed_sources),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace("_", "-"))
    return docs
