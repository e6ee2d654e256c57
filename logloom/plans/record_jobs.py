"""Named jobs over visit documents, tagged records and member profile lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.operators import records, visits
from logloom.sources.tables import read_table


def _visits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "visit_docs")


def visit_pv_uv_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and distinct visitors as a one-row frame."""
    return visits.pv_uv(_visits(spark, data_dir))


def visit_uv_with_anonymous(spark: SparkSession, data_dir: str, preview_rows: int = 20) -> DataFrame:
    """Documents and visitors, where documents without openid count as one visitor.

    A bounded preview of the documents is shown on the console; the documents themselves
    stay distributed.
    """
    docs = _visits(spark, data_dir)
    if preview_rows:
        docs.show(preview_rows, truncate=False)
    return visits.pv_uv_with_anonymous(docs)


def visit_extra_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-level fields of the extra JSON with their value kinds."""
    return visits.extra_fields(_visits(spark, data_dir))


def visit_daily_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily visits, active visitors and anonymous visits."""
    return visits.daily_active(_visits(spark, data_dir))


def visit_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits per day and 0.01-degree map cell."""
    return visits.grid_counts(_visits(spark, data_dir))


def visit_page_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page-to-next-page steps of visitors."""
    return visits.page_paths(_visits(spark, data_dir))


def visit_docs_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visit documents in a typed schema with extra flattened."""
    return visits.typed_docs(_visits(spark, data_dir))


def _tagged(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tagged_records")


def tagged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per record: address, phone, dropped (other tags) or rejected with a reason."""
    return records.split_tagged(_tagged(spark, data_dir)).select("rec_id", "kind", "name", "payload")


def tagged_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tagged records rejected as short or bad_tag."""
    s = records.split_tagged(_tagged(spark, data_dir))
    return s.where(s.kind == "rejected").select("rec_id", "reason")


def tagged_stitch(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Address and phone records of one name in the same 2-second batch, stitched; a preview is shown."""
    stitched = records.stitch_tagged(records.split_tagged(_tagged(spark, data_dir), keep=["rec_id", "sent_ts"]))
    if show:
        stitched.select("batch_end", "label").show(10, truncate=False)
    return stitched


def tagged_latest_profile_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest address and phone per name, computed in batch."""
    return records.latest_profile(records.split_tagged(_tagged(spark, data_dir), keep=["rec_id", "sent_ts"]))


def _profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "profile_lines")


def tagged_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines as keyed, tagged topic records."""
    return records.publish_tagged(_profiles(spark, data_dir))


def delimited_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited lines as JSON objects with configured names."""
    return records.delimited_to_json(_profiles(spark, data_dir))


def delimited_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delimited lines with fewer fields than configured names, with the reason."""
    return records.delimited_rejects(_profiles(spark, data_dir))


def profile_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile lines failing validation, with the first failing rule."""
    return records.profile_rejects(_profiles(spark, data_dir))


def profile_merge_by_id_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest member line per id, computed in batch."""
    return records.latest_by_id(records.valid_profiles(_profiles(spark, data_dir)))


def visit_pv_uv(spark: SparkSession, data_dir: str, target: str | None = None, show: bool = True) -> DataFrame:
    """PV and UV of the visit collection, saved as a one-row document and read back."""
    from logloom.session import run_folder
    from logloom.sinks.documents import load_collection, save_collection

    target = target or f"{run_folder(spark, 'visit_pv_uv')}/result"
    result = visits.pv_uv(_visits(spark, data_dir))
    save_collection(result, target)
    saved = load_collection(spark, target, result.schema)
    if show:
        saved.show()
    return saved


def visit_collection_copy(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """The whole visit collection copied unchanged into another collection, read back."""
    from logloom.session import run_folder
    from logloom.sinks.documents import load_collection, save_collection
    from logloom.sources.tables import SCHEMAS

    target = target or f"{run_folder(spark, 'visit_collection_copy')}/visits"
    save_collection(_visits(spark, data_dir).select("*"), target)
    return load_collection(spark, target, SCHEMAS["visit_docs"])


def visitor_behaviour_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-day return of mini-app visitors and web clients, predicted for the last full day.

    Visitors come from the visit documents (openid), clients from the access log (client
    address).  Each model learns from history before the day preceding the held-out day.
    """
    from pyspark.sql import functions as F

    from logloom.functions.times import utc_day, utc_day_of_millis
    from logloom.operators.access import normalize_access
    from logloom.operators.behaviour import daily_items, predict_return

    o = F.col("openid")
    visits_ev = _visits(spark, data_dir).where(o.isNotNull() & (o != "")).select(
        o.alias("entity"), utc_day("visit_ts").alias("day"), F.col("page").alias("item"))
    access_ev = normalize_access(read_table(spark, data_dir, "access_records"), keep=[]).where(
        F.col("ts_ms").isNotNull()).select(
        F.col("remote_ip").alias("entity"), utc_day_of_millis("ts_ms").alias("day"), F.col("path").alias("item"))
    out = None
    for kind, events in (("visitor", visits_ev), ("client", access_ev)):
        history = daily_items(events).checkpoint()  # compact, read several times
        # The held-out day: the last day before the final (possibly partial) day of data.
        last_day = history.select(F.date_sub(F.max("day"), 1)).first()[0]
        scored = predict_return(history, last_day).select(F.lit(kind).alias("entity_type"), "*")
        out = scored if out is None else out.unionByName(scored)
    return out


def visit_ride_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visitors per day that get from opening the app through map and unlocking to a trip."""
    return visits.ride_funnel(read_table(spark, data_dir, "visit_docs"))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new visitors come back on each later day."""
    return visits.retention(read_table(spark, data_dir, "visit_docs"))
