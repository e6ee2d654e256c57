"""Access-log normalisation: raw topic records to 13 typed columns, plus quarantine.

All steps are column expressions, so Catalyst prunes the unused fields and the whole
parse stays inside whole-stage code generation.  The same functions run on a batch
table and on a streaming DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.operators.partitioning import spread
from logloom.functions.access import (
    ACCESS_LINE_PATTERN,
    matched_access_groups,
    browser_family,
    local_time_to_epoch_ms,
    os_family,
)

# Output fields of a normalised record, in order.
ACCESS_FIELDS = [
    "remote_ip", "ident", "auth_user", "status", "bytes", "handle_time", "ts_ms",
    "method", "path", "protocol", "referrer", "os", "browser",
]

_PARSED = "_access_groups"


def _parses(value_col: str) -> Column:
    return F.coalesce(F.col(value_col).rlike(ACCESS_LINE_PATTERN), F.lit(False))


def _fields_from_groups(g: Column) -> list[Column]:
    target = g[16]
    agent = g[19]
    return [
        g[0].alias("remote_ip"),
        g[1].alias("ident"),
        g[2].alias("auth_user"),
        g[3].try_cast("int").alias("status"),
        F.when(g[4] == F.lit("-"), F.lit(None).cast("long")).otherwise(g[4].try_cast("long")).alias("bytes"),
        g[5].try_cast("long").alias("handle_time"),
        local_time_to_epoch_ms(g[6], g[7], g[8], g[9], g[10], g[11], g[12], g[13], g[14]).alias("ts_ms"),
        g[15].alias("method"),
        F.substring_index(target, "?", 1).alias("path"),
        g[17].alias("protocol"),
        g[18].alias("referrer"),
        os_family(agent).alias("os"),
        browser_family(agent).alias("browser"),
    ]


def normalize_access(records: DataFrame, keep: list[str] | None = None, value_col: str = "value",
                     with_agent: bool = False) -> DataFrame:
    """Parsed records only: ``keep`` columns (default ``rec_id``), then the 13 fields.

    ``with_agent`` adds the raw agent text as ``agent``.
    """
    keep = ["rec_id"] if keep is None else keep
    g = F.col(_PARSED)
    fields = _fields_from_groups(g)
    if with_agent:
        fields.append(g[19].alias("agent"))
    records = spread(records.select(*dict.fromkeys([*keep, value_col])))
    # The match test and the group cut run once per row inside a one-row ``inline``
    # generator.  Catalyst cannot push later filters (``ts_ms IS NOT NULL``, the match
    # itself) below a generator, so the regex is never re-run inside a pushed-down
    # filter, and it runs after ``spread``, on every core.
    ok = _parses(value_col)
    parsed = records.select(
        *[F.col(c) for c in keep],
        F.inline(F.array(F.struct(ok.alias("_ok"), F.when(ok, matched_access_groups(value_col)).alias(_PARSED)))),
    )
    return parsed.where(F.col("_ok")).select(*[F.col(c) for c in keep], *fields)


def access_rejects(records: DataFrame, value_col: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Records whose value does not parse: ``rec_id, reason, value`` and the ``keep`` columns; reason null/empty/layout."""
    v = F.col(value_col)
    reason = (
        F.when(v.isNull(), F.lit("null"))
        .when(v == F.lit(""), F.lit("empty"))
        .otherwise(F.lit("layout"))
    )
    records = spread(records.select("rec_id", value_col, *keep))
    return records.where(~_parses(value_col)).select("rec_id", reason.alias("reason"), v.alias("value"), *keep)


def field_texts(norm: DataFrame) -> list[Column]:
    """The 13 fields as text: decimal or plain text, a null written as ``-``."""
    return [F.coalesce(F.col(c).cast("string"), F.lit("-")) for c in ACCESS_FIELDS]


def as_tsv(norm: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each normalised record as one tab-separated line ``line``."""
    keep = ["rec_id"] if keep is None else keep
    return norm.select(*keep, F.concat_ws("\t", *field_texts(norm)).alias("line"))


def explode_fields(norm: DataFrame) -> DataFrame:
    """One row per record and field: ``rec_id, pos, field`` (13 rows per record)."""
    return norm.select("rec_id", F.posexplode(F.array(*field_texts(norm))).alias("pos", "field")).select(
        "rec_id", F.col("pos").cast("int").alias("pos"), "field"
    )
