"""Stream jobs: the tables read as Structured Streaming sources.

Each job reads its table's files as a stream with the declared schema, runs stateful
operators under a checkpoint, and writes through a replay-safe sink.  A job function
takes ``(spark, data_dir, root=None)``: ``root`` is the job's folder for checkpoints and
stores; when omitted, a fresh folder under the session's checkpoint folder is used.
Calling a job again with the same ``root`` resumes it from its checkpoints, so totals
continue and replayed batches change nothing.  Each returns what its sink holds,
read back as a DataFrame.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.times import month_key, utc_day, utc_day_of_millis
from logloom.operators import access as acc
from logloom.operators import applog, records, terms, traffic, visits, words
from logloom.operators.numbering import number_lines
from logloom.operators.partitioning import runs
from logloom.session import run_folder
from logloom.sinks.live import ClientFactory, FolderTarget, write_live
from logloom.sinks.store import BatchStore, list_dirs
from logloom.sources.tables import read_table, stream_table
from logloom.sources.tail import _filesystem, read_log_tail
from logloom.streaming import alerts
from logloom.streaming.dictionary import RefreshingTable
from logloom.streaming.runner import dropped_by_watermark, prefer_rocksdb, preview, run_available

PV_KEY = "accesslog_analysis_total_pv"


def _root(spark: SparkSession, job: str, root: str | None) -> str:
    return root.rstrip("/") if root else run_folder(spark, job)


# ---------------------------------------------------------------------------
# Word counts over feed lines
# ---------------------------------------------------------------------------

def _add_up_batches(spark: SparkSession, stream: DataFrame, count: Callable[[DataFrame], DataFrame], keys: list[str],
                    root: str, show: bool = False) -> DataFrame:
    """Count each micro-batch by itself and add the counts up per key.

    Counts need no state and no watermark, so a row counts however late it arrives.
    """
    store = BatchStore(spark, f"{root}/store", schema=count(stream).schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = count(batch).persist()
        try:
            if show:
                preview(counts, 10, f"batch {batch_id}")
            store.write(counts, batch_id)
        finally:
            counts.unpersist()

    run_available(stream.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return store.read_sum(keys, ["count"])


def batch_word_count(spark: SparkSession, data_dir: str, root: str | None = None, show: bool = True,
                     source: DataFrame | None = None) -> DataFrame:
    """Word counts per 2-second arrival batch, from the feed folders read as a stream.

    ``source`` is any stream with ``line`` and ``arrived_ts``, in place of the table.
    """
    lines = source if source is not None else stream_table(spark, data_dir, "news_lines")
    return _add_up_batches(spark, lines, words.batch_word_count, ["batch_end", "word"],
                           _root(spark, "batch_word_count", root), show)


def running_word_count(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running totals per word over every line so far; all totals are emitted after each batch."""
    root = _root(spark, "running_word_count", root)
    prefer_rocksdb(spark)
    totals = words.word_totals(stream_table(spark, data_dir, "news_lines"))
    store = BatchStore(spark, f"{root}/store", schema=totals.schema)
    run_available(
        totals.writeStream.outputMode("complete").foreachBatch(lambda b, i: store.write(b, i)),
        f"{root}/checkpoint",
    )
    return store.read_latest(["word"], ["count"])


def sliding_word_count(spark: SparkSession, data_dir: str, root: str | None = None,
                       source: DataFrame | None = None) -> DataFrame:
    """Word counts over 30-second windows sliding by 10 seconds of arrival time."""
    lines = source if source is not None else stream_table(spark, data_dir, "news_lines")
    return _add_up_batches(spark, lines, words.sliding_word_count, ["window_start", "window_end", "word"],
                           _root(spark, "sliding_word_count", root))


def export_batch_folders(spark: SparkSession, counts: DataFrame, base: str, prefix: str, batch_id: int) -> None:
    """Write ``(batch_ms, word, count)`` rows into ``<base>/<prefix>-<batch_ms>/`` folders.

    Each folder gets a text copy (lines ``(word,count)``) and a typed Parquet copy, both
    under ``batch_id=<micro-batch id>``, with fixed names, so a retried task or a
    replayed micro-batch overwrites the same files instead of adding new ones. The table
    ``<base>/_<prefix>`` notes which folders were written, so that reading needs no search for them.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(base)
        for rows in runs(batches, "batch_ms"):
            ms = rows.column("batch_ms")[0].as_py()
            text, typed = (f"{root}/{prefix}-{ms}/{kind}/batch_id={batch_id}" for kind in ("text", "typed"))
            filesystem.create_dir(text, recursive=True)
            filesystem.create_dir(typed, recursive=True)
            lines = "".join(f"({w},{c})\n" for w, c in zip(rows.column("word").to_pylist(), rows.column("count").to_pylist()))
            with filesystem.open_output_stream(f"{text}/part-00000.txt") as out:
                out.write(lines.encode("utf-8"))
            pq.write_table(rows, f"{typed}/part-00000.parquet", filesystem=filesystem)
            yield pa.RecordBatch.from_pydict({"batch_ms": [ms]})

    grouped = counts.repartition(_file_tasks(spark), "batch_ms").sortWithinPartitions("batch_ms")
    BatchStore(spark, f"{base}/_{prefix}").write(grouped.mapInArrow(write, "batch_ms long"), batch_id)


def _file_tasks(spark: SparkSession) -> int:
    """Tasks for work on many small files, whose number says more than their size."""
    return 4 * spark.sparkContext.defaultParallelism


def read_batch_folders(spark: SparkSession, base: str, prefix: str, kind: str = "text") -> DataFrame:
    """Read back ``<prefix>-<batch_ms>`` folders: counts per (batch, word), added up over micro-batches."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _filesystem(base)
        for batch in batches:
            for ms, batch_id in zip(batch.column("batch_ms").to_pylist(), batch.column("batch_id").to_pylist()):
                folder = f"{root}/{prefix}-{ms}/{kind}/batch_id={batch_id}"
                if kind == "text":
                    with filesystem.open_input_stream(f"{folder}/part-00000.txt") as file:
                        lines = file.read().decode("utf-8").split("\n")[:-1]
                    yield pa.RecordBatch.from_pydict({"batch_ms": pa.array([ms] * len(lines), pa.int64()), "value": pa.array(lines, pa.string())})
                else:
                    yield from pq.read_table(f"{folder}/part-00000.parquet", filesystem=filesystem, partitioning=None).to_batches()

    folders = BatchStore(spark, f"{base}/_{prefix}", schema=T.StructType().add("batch_ms", "long")).frame().repartition(_file_tasks(spark))
    if kind == "text":
        inner = F.expr("substring(value, 2, length(value) - 2)")
        df = folders.mapInArrow(read, "batch_ms long, value string").select(
            "batch_ms",
            F.regexp_extract(inner, r"(?s)^(.*),(-?\d+)\z", 1).alias("word"),
            F.regexp_extract(inner, r"(?s)^(.*),(-?\d+)\z", 2).cast("long").alias("count"),
        )
    else:
        df = folders.mapInArrow(read, "batch_ms long, word string, count long")
    return df.groupBy("batch_ms", "word").agg(F.sum("count").cast("long").alias("count"))


def saved_batch_word_count(spark: SparkSession, data_dir: str, root: str | None = None, prefix: str = "savedTextFile",
                           show: bool = True) -> DataFrame:
    """Each 2-second batch's word counts saved as a text folder and a typed copy per batch."""
    root = _root(spark, "saved_batch_word_count", root)
    out = f"{root}/output"

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = words.batch_word_count(batch).select(F.unix_millis("batch_end").alias("batch_ms"), "word", "count").persist()
        try:
            if show:
                preview(counts, 10, f"batch {batch_id}")
            export_batch_folders(spark, counts, out, prefix, batch_id)
        finally:
            counts.unpersist()

    run_available(stream_table(spark, data_dir, "news_lines").writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return read_batch_folders(spark, out, prefix, "text")


def topic_word_count(spark: SparkSession, data_dir: str, root: str | None = None, show: bool = True,
                     source: DataFrame | None = None) -> DataFrame:
    """Word counts of topic messages per 2-second batch of send time (space split only), each message once."""
    prefer_rocksdb(spark)
    msgs = source if source is not None else stream_table(spark, data_dir, "comments")
    msgs = msgs.dropDuplicates(["msg_id"]).where(F.col("body").isNotNull())
    return _add_up_batches(
        spark, msgs, lambda df: words.batch_word_count(df, ts_col="sent_ts", batch="2 seconds", text_col="body"),
        ["batch_end", "word"], _root(spark, "topic_word_count", root), show)


# ---------------------------------------------------------------------------
# Access-log topic
# ---------------------------------------------------------------------------

def access_line_running(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running count per whole access-log line (changed totals emitted each batch)."""
    root = _root(spark, "access_line_running", root)
    prefer_rocksdb(spark)
    recs = stream_table(spark, data_dir, "access_records")
    counts = recs.where(F.col("value").isNotNull()).groupBy(F.col("value").alias("line")).agg(
        F.count(F.lit(1)).alias("count")
    )
    store = BatchStore(spark, f"{root}/store", schema=counts.schema)
    run_available(counts.writeStream.outputMode("update").foreachBatch(lambda b, i: store.write(b, i)),
                  f"{root}/checkpoint")
    return store.read_latest(["line"], ["count"])


def pv_running_publish(spark: SparkSession, data_dir: str, root: str | None = None, key: str = PV_KEY,
                       processing_time: str | None = None) -> DataFrame:
    """Running page-view total, published as one key-value pair after each batch."""
    root = _root(spark, "pv_running_publish", root)
    total = stream_table(spark, data_dir, "access_records").agg(F.count("*").cast("string").alias("value"))
    pairs = total.select(F.lit(key).alias("key"), "value")
    target = FolderTarget(spark, f"{root}/kv", pairs.schema, "key")
    run_available(
        pairs.writeStream.outputMode("complete").foreachBatch(lambda b, i: write_live(b, i, target.client(), target.commit)),
        f"{root}/checkpoint", processing_time=processing_time)
    return target.read()


def access_security_alerts(spark: SparkSession, data_dir: str, root: str | None = None, min_requests: int = alerts.MIN_REQUESTS,
                           source: DataFrame | None = None, publish: Callable[[DataFrame], None] | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Client addresses that keep sending refused or misdirected requests, one row for each episode.

    Every batch hands its new and changed alerts to ``publish`` as ``key`` and ``value`` rows, such as
    ``lambda rows: write_topic(rows, servers, topic)``. A repeated batch publishes the same rows again. ``source`` is any
    stream of access records, in place of the table.
    """
    root = _root(spark, "access_security_alerts", root)
    recs = source if source is not None else stream_table(spark, data_dir, "access_records", max_files_per_trigger)
    prefer_rocksdb(spark)
    changes = alerts.alert_changes(alerts.suspicious_requests(acc.normalize_access(recs, keep=[])), min_requests)
    store = BatchStore(spark, f"{root}/alerts", schema=changes.schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            store.write(batch, batch_id)
            if publish:
                publish(alerts.alert_messages(batch))
        finally:
            batch.unpersist()

    run_available(changes.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint")
    return alerts.current_alerts(store.frame(), "batch_id")


def watermarked_minute_counts(spark: SparkSession, data_dir: str, root: str | None = None,
                              delay: str = "10 minutes", max_files_per_trigger: int | None = None) -> DataFrame:
    """Requests per minute of request time on the stream, late records dropped by a watermark.

    Spark's event-time watermark (largest request time of earlier micro-batches minus
    ``delay``) drops records whose minute has already closed.  Spark moves the watermark
    forward one micro-batch later than the batch that raised the maximum, so this live
    form drops a subset of what ``plans.access_jobs.watermarked_minute_counts`` (the exact
    arrival-minute definition, computed in batch) drops.  Update mode emits the changed
    minutes of every micro-batch into a replay-safe store, so a finite run also keeps
    the last minutes.  The number of records dropped as late is printed and
    written to ``<root>/dropped`` per run.
    """
    root = _root(spark, "watermarked_minute_counts", root)
    recs = stream_table(spark, data_dir, "access_records", max_files_per_trigger)
    events = acc.normalize_access(recs, keep=[]).where(F.col("ts_ms").isNotNull()).select(
        F.timestamp_millis("ts_ms").alias("event_ts"))
    counts = (
        events.withWatermark("event_ts", delay)
        .groupBy(F.window("event_ts", "1 minute").alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"))
        .select(F.col("w.start").alias("window_start"), "requests")
    )
    store = BatchStore(spark, f"{root}/store", schema=counts.schema)
    query = run_available(counts.writeStream.outputMode("update").foreachBatch(lambda b, i: store.write(b, i)),
                          f"{root}/checkpoint")
    dropped = dropped_by_watermark(query)
    print(f"records dropped as late: {dropped}")
    spark.createDataFrame([(query.runId and str(query.runId), dropped)], "run_id string, dropped long").write.mode(
        "append").parquet(f"{root}/dropped")
    return store.read_latest(["window_start"], ["requests"])


def running_uv_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running distinct client addresses per request day; no record is dropped as late."""
    root = _root(spark, "running_uv_stream", root)
    prefer_rocksdb(spark)
    norm = acc.normalize_access(stream_table(spark, data_dir, "access_records"), keep=[])
    pairs = norm.where(F.col("ts_ms").isNotNull()).select(utc_day_of_millis("ts_ms").alias("day"), "remote_ip")
    uv = pairs.dropDuplicates(["day", "remote_ip"]).groupBy("day").agg(F.count(F.lit(1)).alias("uv"))
    store = BatchStore(spark, f"{root}/store", schema=uv.schema)
    run_available(uv.writeStream.outputMode("update").foreachBatch(lambda b, i: store.write(b, i)),
                  f"{root}/checkpoint")
    return store.read_latest(["day"], ["uv"])


def access_hourly_rollup_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Hourly rollup per path, merged batch by batch; late records update past hours."""
    root = _root(spark, "access_hourly_rollup_upsert", root)
    norm = acc.normalize_access(stream_table(spark, data_dir, "access_records"), keep=[])
    store = BatchStore(spark, f"{root}/rollup")

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write(traffic.hourly_path_rollup(batch), batch_id)

    run_available(norm.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return store.read_sum(["hour_start", "path"], ["requests", "errors", "total_bytes"])


def ip_first_last_seen(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-client first/last request time, requests and distinct paths, merged batch by batch.

    Each batch writes two deltas: a per-client summary (min, max, count fold exactly) and
    the client's distinct paths (a set, unioned on read), so merging is order-free and a
    replayed batch replaces itself.
    """
    root = _root(spark, "ip_first_last_seen", root)
    norm = acc.normalize_access(stream_table(spark, data_dir, "access_records"), keep=[])
    summary = BatchStore(spark, f"{root}/summary")
    paths = BatchStore(spark, f"{root}/paths")

    def sink(batch: DataFrame, batch_id: int) -> None:
        timed = batch.where(F.col("ts_ms").isNotNull()).persist()
        try:
            summary.write(timed.groupBy("remote_ip").agg(
                F.min("ts_ms").alias("first_ms"), F.max("ts_ms").alias("last_ms"),
                F.count(F.lit(1)).alias("requests")), batch_id)
            paths.write(timed.select("remote_ip", "path").distinct(), batch_id)
        finally:
            timed.unpersist()

    run_available(norm.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    s = summary.read_fold(["remote_ip"], lambda: [
        F.timestamp_millis(F.min("first_ms")).alias("first_seen"),
        F.timestamp_millis(F.max("last_ms")).alias("last_seen"),
        F.sum("requests").cast("long").alias("requests"),
    ])
    p = paths.read_fold(["remote_ip"], lambda: [F.count_distinct("path").alias("paths")])
    return s.join(p, "remote_ip").select("remote_ip", "first_seen", "last_seen", "requests", "paths")


def access_partitioned_store(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Normalised records written once into day partitions; unparsed records to quarantine.

    Both outputs are Spark's file sink, which commits each batch's files in its metadata
    log, so a restart or replay never exposes a file twice.
    """
    root = _root(spark, "access_partitioned_store", root)
    recs = stream_table(spark, data_dir, "access_records")
    norm = acc.normalize_access(recs).withColumn("day", utc_day_of_millis("ts_ms"))
    rejects = acc.access_rejects(recs)
    run_available(norm.writeStream.format("parquet").partitionBy("day").option("path", f"{root}/store"),
                  f"{root}/checkpoint-store")
    run_available(rejects.writeStream.format("parquet").option("path", f"{root}/quarantine"),
                  f"{root}/checkpoint-quarantine")
    stored = spark.read.schema(norm.schema).parquet(f"{root}/store")
    return stored.groupBy(F.col("day").cast("date").alias("day")).agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# Application logs
# ---------------------------------------------------------------------------

def _distinct_log_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log lines as a stream, re-read rows dropped (a repeated row has the same arrival).

    The keys seen stay in RocksDB without expiry, so neither a late file nor a late re-read
    changes a count.
    """
    prefer_rocksdb(spark)
    return stream_table(spark, data_dir, "app_log_lines").dropDuplicates(["file_name", "line_no", "arrived_ts"])


def log_level_running(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Running number of lines per level."""
    root = _root(spark, "log_level_running", root)
    counts = _distinct_log_stream(spark, data_dir).groupBy(
        applog.level_of("line").alias("log_level")).agg(F.count(F.lit(1)).alias("count"))
    store = BatchStore(spark, f"{root}/store", schema=counts.schema)
    run_available(counts.writeStream.outputMode("update").foreachBatch(lambda b, i: store.write(b, i)),
                  f"{root}/checkpoint")
    return store.read_latest(["log_level"], ["count"])


def log_level_sliding_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Lines per level in sliding windows of arrival time."""
    root = _root(spark, "log_level_sliding", root)
    counts = applog.level_sliding(_distinct_log_stream(spark, data_dir))
    store = BatchStore(spark, f"{root}/store", schema=counts.schema)
    run_available(counts.writeStream.outputMode("update").foreachBatch(lambda b, i: store.write(b, i)),
                  f"{root}/checkpoint")
    return store.read_latest(["window_start", "window_end", "log_level"], ["count"])


def log_monitor_archive_ids(spark: SparkSession, data_dir: str, root: str | None = None, levels: list[str] | None = None,
                            show: bool = False) -> DataFrame:
    """Archive the error lines of the logs under an id that replays and restarts don't change; reject short lines.

    The id is the SHA-256 of file name, tab and line number, so it depends on the line's place alone.
    """
    root = _root(spark, "log_monitor", root)
    lines = _distinct_log_stream(spark, data_dir)
    row_id = F.sha2(F.concat_ws("\t", "file_name", F.col("line_no").cast("string")), 256)
    fields = ["id", "file_name", "line_no", "log_level", "method", "content"]
    archive = BatchStore(spark, f"{root}/archive", schema=applog.parsed_ok(lines).withColumn("id", row_id).select(*fields).schema)
    rejects = BatchStore(spark, f"{root}/rejects")

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = applog.parse_lines(batch, applog.LINE_KEY + ["line"]).persist()
        try:
            errors = applog.filter_levels(parsed.where(F.col("status") == "ok"), levels).withColumn("id", row_id).select(*fields)
            if show:
                preview(errors, 10, f"batch {batch_id}: archived errors")
            archive.write(errors, batch_id)
            rejects.write(parsed.where(F.col("status") == "rejected").select("file_name", "line_no", "reason", "line"), batch_id)
        finally:
            parsed.unpersist()

    run_available(lines.writeStream.foreachBatch(sink), f"{root}/checkpoint-archive")
    return archive.frame().dropDuplicates(["id"]).select(*fields)


def log_monitor(spark: SparkSession, data_dir: str, root: str | None = None, levels: list[str] | None = None,
                show: bool = True) -> DataFrame:
    """Monitor log files: archive error lines, reject short lines, and keep running and sliding level counts.

    Returns the archive without its ids.
    """
    root = _root(spark, "log_monitor", root)
    archive = log_monitor_archive_ids(spark, data_dir, root, levels, show)
    log_level_running(spark, data_dir, f"{root}/running")
    log_level_sliding_stream(spark, data_dir, f"{root}/sliding")
    return archive.drop("id")


def log_tail_ingest(spark: SparkSession, folder: str, root: str, charset: str = "utf-8", suffix: str = ".log",
                    range_bytes: int = 128 << 20) -> DataFrame:
    """Ingest growing log files under ``folder``: each complete line delivered once, with its number in the file.

    Tasks read up to ``range_bytes`` of one file or of many small ones, and number their own lines; each batch also notes how many lines every file has by
    then. Calling again with the same ``root`` resumes every file at its saved byte position. Returns everything
    delivered so far: file_name, line_no, line.
    """
    lines = BatchStore(spark, f"{root}/lines", schema=T.StructType().add("file_name", "string").add("line_no", "integer").add("line", "string"))
    counts = BatchStore(spark, f"{root}/line-counts", schema=T.StructType().add("file_name", "string").add("lines", "long"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            numbered, so_far = number_lines(batch, counts.before(batch_id))
            counts.write(so_far, batch_id)
            lines.write(numbered, batch_id)
        finally:
            batch.unpersist()

    tail = read_log_tail(spark, folder, charset, suffix, range_bytes)
    run_available(tail.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return lines.frame().select("file_name", "line_no", "line")


# ---------------------------------------------------------------------------
# Messages and the watch list
# ---------------------------------------------------------------------------

def _message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages with text, each id once however late a copy arrives."""
    prefer_rocksdb(spark)
    return terms.non_empty(stream_table(spark, data_dir, "comments").dropDuplicates(["msg_id"]))


def watch_term_daily(spark: SparkSession, data_dir: str, root: str | None = None, refresh_seconds: int = 300) -> DataFrame:
    """Messages per day mentioning each watch-list term, merged into one table per month.

    The watch list is reloaded at the first batch after it turns five minutes old (the
    last good list is kept if a reload fails), and every message is matched against the
    list version of its five-minute send-time slot.  Daily counts of the
    batch are additive deltas (a message is in exactly one batch after de-duplication),
    written per month table ``word_count_<yyyyMM>`` under the batch id.
    """
    root = _root(spark, "watch_term_daily", root)
    msgs = _message_stream(spark, data_dir)
    lexicon = terms.share_lexicon(spark, read_table(spark, data_dir, "lexicon"))
    watch_list = RefreshingTable(
        lambda: read_table(spark, data_dir, "watch_terms").where(F.col("word").isNotNull())
        .select("word", "valid_from", "valid_to"),
        max_age_s=refresh_seconds,
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        watch = watch_list.get()  # reloaded once five minutes old; the last good list on failure
        seg = terms.segment_messages(spark, batch, lexicon, keep=["msg_id", "sent_ts"])
        matched = terms.snapshot_matches(seg, watch, refresh_seconds)
        daily = terms.monthly_daily_counts(terms.daily_term_counts(matched)).persist()
        try:
            for (month,) in daily.select("month").distinct().collect():  # months touched by this batch
                BatchStore(spark, f"{root}/tables/word_count_{month}").write(
                    daily.where(F.col("month") == month).select("day", "word", "count"), batch_id)
        finally:
            daily.unpersist()

    run_available(msgs.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return read_month_tables(spark, f"{root}/tables")


def term_dictionary_refresh_processing_time(
        spark: SparkSession, data_dir: str, root: str | None = None, clock: Callable[[], float] = time.time,
        refresh_seconds: int = 300, max_files_per_trigger: int | None = None) -> DataFrame:
    """Match messages as they arrive against the watch list that the job had loaded by then.

    Arrivals are the stream; a message counts at its first one. The job reads the list again once it is older
    than ``refresh_seconds`` by its ``clock``, and keeps the last good one if that fails. Which of the list's versions
    a message meets follows from its arrival, so catching up on old arrivals gives what a live job gave.
    """
    root = _root(spark, "term_dictionary_refresh_processing_time", root)
    prefer_rocksdb(spark)
    arrivals = stream_table(spark, data_dir, "comment_arrivals", max_files_per_trigger)
    first = arrivals.groupBy("msg_id").agg(F.min("arrived_ts").alias("arrived_ts"))
    lexicon = terms.share_lexicon(spark, read_table(spark, data_dir, "lexicon"))
    columns = ["word", "valid_from", "valid_to"]
    watch_list = RefreshingTable(lambda: read_table(spark, data_dir, "watch_terms").select(*columns), refresh_seconds, clock)
    started = BatchStore(spark, f"{root}/started", schema=T.StructType().add("arrived_ts", "timestamp"))
    store = BatchStore(spark, f"{root}/matches", schema=T.StructType().add("msg_id", "long").add("word", "string").add("loaded_ts", "timestamp"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            start = started.frame().agg(F.min("arrived_ts")).first()[0]
            if start is None:
                started.write(batch.agg(F.min("arrived_ts").alias("arrived_ts")), batch_id)
                start = started.frame().agg(F.min("arrived_ts")).first()[0]
            messages = terms.non_empty(read_table(spark, data_dir, "comments")).select("msg_id", "body").join(batch, "msg_id")
            seg = terms.segment_messages(spark, messages, lexicon, keep=["arrived_ts"])
            store.write(terms.loaded_list_matches(seg, watch_list.get(), F.lit(start), refresh_seconds=refresh_seconds), batch_id)
        finally:
            batch.unpersist()

    run_available(first.writeStream.outputMode("update").foreachBatch(sink), f"{root}/checkpoint")
    return store.frame().select("msg_id", "word", "loaded_ts").distinct()


def read_month_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    frames = []
    for name in sorted(list_dirs(spark, tables_dir)):
        if name.startswith("word_count_"):
            t = BatchStore(spark, f"{tables_dir}/{name}").read_sum(["day", "word"], ["count"])
            frames.append(t.select(F.lit(name[len("word_count_"):]).alias("month"), "day", "word", "count"))
    if not frames:
        return spark.createDataFrame([], "month string, day date, word string, count bigint")
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def term_daily_upsert(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Per-batch term counts merged into a daily total table, replay-safe.

    A message is in one micro-batch only, so the 3-second counts of each micro-batch add up.
    """
    lexicon = terms.share_lexicon(spark, read_table(spark, data_dir, "lexicon"))
    watch = terms.watch_words(read_table(spark, data_dir, "watch_terms"))

    def count(msgs: DataFrame) -> DataFrame:
        seg = terms.segment_messages(spark, msgs, lexicon, keep=["msg_id", "sent_ts"])
        return terms.batch_term_counts(terms.matched_words(seg, watch, ["msg_id", "sent_ts"]), 3)

    per_batch = _add_up_batches(spark, _message_stream(spark, data_dir), count, ["batch_end", "word"],
                                _root(spark, "term_daily_upsert", root))
    day = utc_day(F.col("batch_end") - F.expr("INTERVAL 1 MICROSECOND"))
    return per_batch.groupBy(day.alias("day"), "word").agg(F.sum("count").cast("long").alias("count"))


def route_month_tables(spark: SparkSession, daily: DataFrame, tables_dir: str) -> DataFrame:
    """Put daily totals into one table per month, ``word_count_<yyyyMM>``, created on first use.

    A month's table is a partition. Running again replaces the months it has totals for and leaves the others.
    """
    named = daily.select(F.concat(F.lit("word_count_"), month_key("day")).alias("table_name"), "day", "word", "count")
    named.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("table_name").parquet(tables_dir)
    return spark.read.schema(named.schema).parquet(tables_dir)


def term_monthly_tables(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Rows and total count of each month table holding the daily term totals."""
    root = _root(spark, "term_monthly_tables", root)
    from logloom.plans.text_jobs import term_daily_counts

    routed = route_month_tables(spark, term_daily_counts(spark, data_dir), f"{root}/tables")
    return routed.groupBy("table_name").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("count").cast("long").alias("total")
    )


# ---------------------------------------------------------------------------
# Tagged topic and member profiles
# ---------------------------------------------------------------------------

def tagged_latest_profile(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Latest address and phone per name, merged batch by batch into a profile table.

    A batch delta holds, per name, the latest record of each kind with its ordering key;
    folding deltas takes the maximum ordering again, so merges commute and repeat safely.
    """
    root = _root(spark, "tagged_latest_profile", root)
    split = records.split_tagged(stream_table(spark, data_dir, "tagged_records"), keep=["rec_id", "sent_ts"])
    store = BatchStore(spark, f"{root}/profiles")

    def delta(df: DataFrame) -> DataFrame:
        rows = df.where(F.col("kind").isin("address", "phone"))
        order = F.struct("sent_ts", "rec_id")
        a = F.col("kind") == "address"
        p = F.col("kind") == "phone"
        return rows.groupBy("name").agg(
            F.max(F.when(a, order)).alias("address_order"),
            F.max_by(F.when(a, F.col("payload")), F.when(a, order)).alias("address"),
            F.max(F.when(p, order)).alias("phone_order"),
            F.max_by(F.when(p, F.col("payload")), F.when(p, order)).alias("phone"),
            F.max("sent_ts").alias("updated_ts"),
        )

    run_available(split.writeStream.foreachBatch(lambda b, i: store.write(delta(b), i)), f"{root}/checkpoint")
    return store.read_fold(["name"], lambda: [
        F.max_by("address", "address_order").alias("address"),
        F.max_by("phone", "phone_order").alias("phone"),
        F.max("updated_ts").alias("updated_ts"),
    ])


def tagged_stitch_stream(spark: SparkSession, data_dir: str, root: str | None = None, show: bool = True) -> DataFrame:
    """Stitch address and phone records of one name within a 2-second batch, as a stream.

    A stream-stream inner join on ``(name, batch_end)``.  Its state stays in RocksDB without
    expiry, so a partner that arrives late is still found.  Output is
    appended to Spark's exactly-once file sink and returned read back.
    """
    root = _root(spark, "tagged_stitch_stream", root)
    prefer_rocksdb(spark)
    split = records.split_tagged(
        stream_table(spark, data_dir, "tagged_records"),
        keep=["rec_id", "sent_ts"],
    )
    stitched = records.stitch_tagged(split)
    run_available(stitched.writeStream.format("parquet").option("path", f"{root}/stitched").outputMode("append"),
                  f"{root}/checkpoint")
    out = spark.read.schema(stitched.schema).parquet(f"{root}/stitched")
    if show:
        out.select("batch_end", "label").show(10, truncate=False)
    return out


def profile_merge_by_id(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Member table upserted by id (latest line wins); rejected lines quarantined with a reason."""
    root = _root(spark, "profile_merge_by_id", root)
    lines = stream_table(spark, data_dir, "profile_lines")
    members = BatchStore(spark, f"{root}/members")
    quarantine = BatchStore(spark, f"{root}/quarantine")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            members.write(records.latest_by_id(records.valid_profiles(batch)), batch_id)
            quarantine.write(records.profile_rejects(batch), batch_id)
        finally:
            batch.unpersist()

    run_available(lines.writeStream.foreachBatch(sink), f"{root}/checkpoint")
    return records.latest_by_id(members.frame().drop("batch_id"))


# ---------------------------------------------------------------------------
# Visit documents
# ---------------------------------------------------------------------------

def visitor_profile_publish(spark: SparkSession, data_dir: str, root: str | None = None, make_client: ClientFactory | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Current profile of every visitor, kept in a live key-value store that the job writes after each batch.

    Spark's state holds the profiles. Each batch writes the whole profile of every visitor it saw, so a repeated or
    half-written batch replaces rows and adds nothing. ``make_client`` gives the client of a task; without it the profiles go
    to a store in the job's folder. Returns that store, or with ``make_client`` an empty table.
    """
    root = _root(spark, "visitor_profile_publish", root)
    prefer_rocksdb(spark)
    profiles = visits.visitor_profiles(stream_table(spark, data_dir, "visit_docs", max_files_per_trigger))
    target = FolderTarget(spark, f"{root}/profiles", profiles.schema, "openid")
    client, commit = (make_client, None) if make_client else (target.client(), target.commit)
    run_available(profiles.writeStream.outputMode("update").foreachBatch(lambda b, i: write_live(b, i, client, commit)), f"{root}/checkpoint")
    return target.read()
