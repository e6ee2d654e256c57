"""Visit documents of the bike-sharing mini app: PV/UV, daily activity, map cells,
page paths and the schemaless ``extra`` field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.operators.sequences import DEFAULT_CHUNK, transitions


def pv_uv(visits: DataFrame) -> DataFrame:
    """pv = documents with an id; uv = distinct non-null openid (empty string counts)."""
    return visits.agg(F.count("_id").alias("pv"), F.count_distinct("openid").alias("uv"))


def pv_uv_with_anonymous(visits: DataFrame) -> DataFrame:
    """uv where all documents without openid together count as one visitor."""
    o = F.col("openid")
    return visits.agg(
        F.count(F.lit(1)).alias("pv"),
        (F.count_distinct(o) + F.max(F.when(o.isNull(), 1).otherwise(0))).cast("long").alias("uv"),
    )


def daily_active(visits: DataFrame) -> DataFrame:
    o = F.col("openid")
    named = o.isNotNull() & (o != F.lit(""))
    return visits.groupBy(utc_day("visit_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count_distinct(F.when(named, o)).alias("visitors"),
        F.count(F.when(~named | o.isNull(), 1)).alias("anonymous"),
    )


def grid_counts(visits: DataFrame) -> DataFrame:
    lat, lng, o = F.col("lat"), F.col("lng"), F.col("openid")
    placed = lat.isNotNull() & lng.isNotNull() & ~((lat == 0) & (lng == 0))
    return (
        visits.where(placed)
        .groupBy(
            utc_day("visit_ts").alias("day"),
            F.floor(lat * F.lit(100.0)).cast("int").alias("cell_lat"),
            F.floor(lng * F.lit(100.0)).cast("int").alias("cell_lng"),
        )
        .agg(
            F.count(F.lit(1)).alias("visits"),
            F.count_distinct(F.when(o != F.lit(""), o)).alias("visitors"),
        )
    )


def page_paths(visits: DataFrame, chunk_us: int = DEFAULT_CHUNK * 1000, balanced: bool = False) -> DataFrame:
    """Steps from each visit to the visitor's next visit, counted per page pair."""
    o = F.col("openid")
    rows = visits.where(o.isNotNull() & (o != F.lit(""))).select(
        "openid", F.unix_micros("visit_ts").alias("t"), "_id", "page"
    )
    pairs = transitions(rows, "openid", "t", "_id", "page", gap=None, chunk=chunk_us, balanced=balanced)
    return pairs.groupBy(F.col("from_v").alias("from_page"), F.col("to_v").alias("to_page")).agg(
        F.count(F.lit(1)).alias("steps"), F.count_distinct("openid").alias("visitors")
    )


def _kind(variant_value: F.Column) -> F.Column:
    """JSON value kind of a variant: string, number, boolean, object, array or null."""
    t = F.schema_of_variant(variant_value)
    return (
        F.when(variant_value.isNull() | (t == F.lit("VOID")), F.lit("null"))
        .when(t == F.lit("STRING"), F.lit("string"))
        .when(t == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(t.startswith("OBJECT"), F.lit("object"))
        .when(t.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def parse_extra(extra: F.Column) -> F.Column:
    """``extra`` as a variant when it is one complete JSON object, else null."""
    # Parsed as the first of two array items, the second being its length: text that holds more than
    # one value, or anything behind it, moves or breaks the second item.
    pair = F.try_parse_json(F.concat(F.lit("["), extra, F.lit(","), F.length(extra), F.lit("]")))
    item = lambda i, kind: F.try_variant_get(pair, f"$[{i}]", kind)
    alone = (item(1, "long") == F.length(extra)) & item(2, "variant").isNull()
    return F.when(alone & F.schema_of_variant(item(0, "variant")).startswith("OBJECT"), item(0, "variant"))


def extra_fields(visits: DataFrame) -> DataFrame:
    """Top-level fields of ``extra`` with their JSON kinds, counted over documents."""
    fields = visits.select(F.explode(parse_extra(F.col("extra")).try_cast("map<string,variant>")).alias("field", "value"))
    return fields.groupBy("field", _kind(F.col("value")).alias("kind")).agg(F.count(F.lit(1)).alias("docs"))


_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]


def typed_docs(visits: DataFrame) -> DataFrame:
    """Documents in a declared schema with ``extra`` flattened into typed columns."""
    v = parse_extra(F.col("extra"))

    def field(path: str) -> F.Column:
        return F.try_variant_get(v, path, "variant")

    def kind_of(path: str) -> F.Column:
        return F.schema_of_variant(field(path))

    bike = kind_of("$.bikeId")
    bike_id = F.when(
        (bike == F.lit("STRING")) | bike.startswith("DECIMAL") | bike.isin(*_INTEGER_KINDS, "DOUBLE", "FLOAT"),
        F.try_variant_get(v, "$.bikeId", "string"),
    )
    ver = F.when(kind_of("$.ver") == F.lit("STRING"), F.try_variant_get(v, "$.ver", "string"))
    net = F.when(kind_of("$.net") == F.lit("STRING"), F.try_variant_get(v, "$.net", "string"))
    battery = F.when(kind_of("$.battery").isin(*_INTEGER_KINDS), F.try_variant_get(v, "$.battery", "int"))
    coupon = F.when(kind_of("$.coupon.code") == F.lit("STRING"), F.try_variant_get(v, "$.coupon.code", "string"))
    parse_ok = F.col("extra").isNull() | v.isNotNull()
    return visits.select(
        "_id", "openid", "page", "visit_ts", "lat", "lng",
        bike_id.alias("bike_id"), ver.alias("ver"), net.alias("net"), battery.alias("battery"),
        coupon.alias("coupon_code"), parse_ok.alias("parse_ok"),
    )


#: Pages that lead from opening the app to a trip, in order.
RIDE_PAGES = ["pages/index/index", "pages/map/map", "pages/unlock/unlock", "pages/trip/detail"]


def named_visits(visits: DataFrame) -> DataFrame:
    """Documents of a known visitor, with their UTC ``day``."""
    return visits.where(F.col("openid") != F.lit("")).withColumn("day", utc_day("visit_ts"))


def ride_funnel(visits: DataFrame, pages: list[str] | None = None) -> DataFrame:
    """Per day and step, the visitors that opened the first pages one after the other, at rising times.

    The earliest way through the steps is enough: a visitor's time at a step is the first visit of its page after
    their time at the step before. Each step is a minimum per visitor and day, so no list of visits is collected.
    """
    pages = pages or RIDE_PAGES
    rows = named_visits(visits).select("day", "openid", "page", "visit_ts")
    reached = rows.where(F.col("page") == pages[0]).groupBy("day", "openid").agg(F.min("visit_ts").alias("at"))
    counts = []
    for step, page in enumerate(pages, 1):
        if step > 1:
            later = rows.where(F.col("page") == page).join(reached, ["day", "openid"]).where(F.col("visit_ts") > F.col("at"))
            reached = later.groupBy("day", "openid").agg(F.min("visit_ts").alias("at"))
        counts.append(reached.groupBy("day").agg(F.count("*").alias("visitors")).withColumn("step", F.lit(step)))
    found = counts[0]
    for more in counts[1:]:
        found = found.unionByName(more)
    named = F.explode(F.array(*[F.struct(F.lit(k).alias("step"), F.lit(p).alias("page")) for k, p in enumerate(pages, 1)]))
    steps = rows.select("day").distinct().select("day", named.alias("s")).select("day", "s.*")
    return steps.join(found, ["day", "step"], "left").select("day", "step", "page", F.coalesce("visitors", F.lit(0)).alias("visitors"))


def retention(visits: DataFrame) -> DataFrame:
    """Per first day of visitors and later day: how many of them have a visit that day, and their share."""
    active = named_visits(visits).select("openid", "day").distinct()
    first = Window.partitionBy("openid")  # one row for each of a visitor's days
    found = active.withColumn("cohort_day", F.min("day").over(first)).groupBy("cohort_day", "day").agg(F.count("*").alias("visitors"))
    size = F.max(F.when(F.col("day") == F.col("cohort_day"), F.col("visitors"))).over(Window.partitionBy("cohort_day"))
    return found.withColumn("cohort_size", size).select(
        "cohort_day", F.date_diff("day", "cohort_day").alias("days_after"), "visitors", "cohort_size",
        (F.col("visitors") / F.col("cohort_size")).alias("share"),
    )


def visitor_profiles(visits: DataFrame) -> DataFrame:
    """One row per visitor: documents, first and last time, last page, and last usable position (a stream or a table)."""
    lat, lng = F.col("lat"), F.col("lng")
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = finite(lat) & finite(lng) & ~((lat == 0) & (lng == 0))
    order = F.struct("visit_ts", "_id")
    return visits.where(F.col("openid") != F.lit("")).groupBy("openid").agg(
        F.count("*").alias("visits"), F.min("visit_ts").alias("first_ts"), F.max("visit_ts").alias("last_ts"),
        F.max_by("page", order).alias("last_page"), F.max_by(F.struct("lat", "lng"), F.when(usable, order)).alias("place"),
    ).select("openid", "visits", "first_ts", "last_ts", "last_page", "place.lat", "place.lng")
