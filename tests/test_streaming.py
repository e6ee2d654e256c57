"""Stream jobs: the stream result equals the batch result, also across a stop and restart,
and replayed batches change nothing."""

import os

import pytest
from pyspark.sql import functions as F

import oracle
from logloom.plans.expected_sql import QUERIES
from logloom.sinks.store import BatchStore
from logloom.sources.tables import read_table
from logloom.streaming import jobs


def _split_into_parts(spark, src_dir, name, dst_dir, parts, order_col):
    """Write a table as a folder of part files, appended one part per step (arrival order)."""
    df = read_table(spark, src_dir, name)
    edges = df.approxQuantile(order_col, [i / parts for i in range(1, parts)], 0.0) if parts > 1 else []
    bounds = [None, *edges, None]
    folder = os.path.join(dst_dir, f"{name}.parquet")
    steps = []
    for i in range(parts):
        cond = F.lit(True)
        if bounds[i] is not None:
            cond = cond & (F.col(order_col) >= bounds[i])
        if bounds[i + 1] is not None:
            cond = cond & (F.col(order_col) < bounds[i + 1])
        steps.append(df.where(cond))
    return folder, steps


def _append(step, folder):
    step.coalesce(1).write.mode("append").parquet(folder)


def _rows(df):
    return oracle.norm_rows(tuple(r) for r in df.collect())


def test_running_word_count_survives_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    data = os.path.join(scratch, "data")
    folder, steps = _split_into_parts(spark, src, "news_lines", data, 2, "line_no")
    root = os.path.join(scratch, "job")
    _append(steps[0], folder)
    jobs.running_word_count(spark, data, root)
    _append(steps[1], folder)
    got = jobs.running_word_count(spark, data, root)
    want = oracle.duck(src).sql(QUERIES["running_word_count"])
    assert _rows(got) == oracle.norm_rows(want.fetchall())


def test_hourly_rollup_merges_batches_once(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    data = os.path.join(scratch, "data")
    folder, steps = _split_into_parts(spark, src, "access_records", data, 3, "rec_id")
    root = os.path.join(scratch, "job")
    for step in steps:
        _append(step, folder)
        got = jobs.access_hourly_rollup_upsert(spark, data, root)
    # Run again with nothing new: no batch is merged twice.
    got = jobs.access_hourly_rollup_upsert(spark, data, root)
    con = oracle.duck(src)
    sql = QUERIES["access_hourly_rollup_upsert"]
    only_spark, only_sql = oracle.compare(got.select("hour_start", "path", "requests", "errors", "total_bytes"), con, sql)
    assert not only_spark and not only_sql


def test_log_level_running_ignores_reread_rows(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    data = os.path.join(scratch, "data")
    folder = os.path.join(data, "app_log_lines.parquet")
    lines = read_table(spark, src, "app_log_lines")
    root = os.path.join(scratch, "job")
    _append(lines, folder)
    jobs.log_level_running(spark, data, root)
    _append(lines.limit(50), folder)  # the same files listed again
    got = jobs.log_level_running(spark, data, root)
    want = oracle.duck(src).sql(QUERIES["log_level_running"])
    assert _rows(got) == oracle.norm_rows(want.fetchall())


def test_batch_store_replay_is_idempotent(spark, scratch):
    store = BatchStore(spark, os.path.join(scratch, "store"))
    a = spark.createDataFrame([("x", 1), ("y", 2)], "k string, n long")
    b = spark.createDataFrame([("x", 5)], "k string, n long")
    store.write(a, 0)
    store.write(b, 1)
    store.write(b, 1)  # replayed batch
    assert sorted(tuple(r) for r in store.read_sum(["k"], ["n"]).collect()) == [("x", 6), ("y", 2)]
    assert sorted(tuple(r) for r in store.read_latest(["k"], ["n"]).collect()) == [("x", 5), ("y", 2)]
    assert sorted({r["batch_id"] for r in store.frame().collect()}) == [0, 1]
    store.write(b.limit(0), 1)  # a batch is replaced as a whole
    assert sorted(tuple(r) for r in store.read_sum(["k"], ["n"]).collect()) == [("x", 1), ("y", 2)]


def test_pv_total_continues_after_restart(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    data = os.path.join(scratch, "data")
    folder, steps = _split_into_parts(spark, src, "access_records", data, 2, "rec_id")
    root = os.path.join(scratch, "job")
    _append(steps[0], folder)
    first = jobs.pv_running_publish(spark, data, root).collect()
    _append(steps[1], folder)
    final = jobs.pv_running_publish(spark, data, root).collect()
    total = read_table(spark, src, "access_records").count()
    assert int(first[0].value) < total
    assert [(r.key, r.value) for r in final] == [("accesslog_analysis_total_pv", str(total))]


def test_saved_batch_folders_round_trip(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    root = os.path.join(scratch, "job")
    text = jobs.saved_batch_word_count(spark, src, root, show=False)
    typed = jobs.read_batch_folders(spark, os.path.join(root, "output"), "savedTextFile", "typed")
    want = oracle.duck(src).sql(QUERIES["saved_batch_word_count"])
    assert _rows(text) == oracle.norm_rows(want.fetchall()) == _rows(typed.select("batch_ms", "word", "count"))
    names = [n for n in os.listdir(os.path.join(root, "output")) if n.startswith("savedTextFile-")]
    assert names and all(n.split("-")[1].isdigit() for n in names)


def test_batch_folders_are_read_without_a_search(spark, scratch):
    counts = spark.range(300).selectExpr("id div 3 * 2000 as batch_ms", "concat('w,', id) as word", "id as count")
    jobs.export_batch_folders(spark, counts, scratch, "saved", 0)
    jobs.export_batch_folders(spark, counts.limit(0), scratch, "saved", 1)
    for kind in ("text", "typed"):
        found = jobs.read_batch_folders(spark, scratch, "saved", kind)
        assert all("/_saved/" in name for name in found.inputFiles())
        assert sorted(found.collect()) == sorted(counts.collect())


def test_groups_go_on_over_batches():
    import pyarrow as pa

    from logloom.operators.partitioning import runs

    batches = [pa.RecordBatch.from_pydict({"k": pa.array(k, pa.int64())}) for k in ([1, 1, 2], [2], [], [2, 3, 4], [4])]
    assert [t.column("k").to_pylist() for t in runs(iter(batches), "k")] == [[1, 1], [2, 2, 2], [3], [4, 4]]
    assert list(runs(iter(batches[2:3]), "k")) == list(runs(iter([]), "k")) == []


def test_refreshing_table_reloads_when_old_and_keeps_last_good(spark):
    from logloom.streaming.dictionary import RefreshingTable

    now = [0.0]
    versions = [["a"], ["a", "b"], None, ["c"]]
    calls = [0]

    def load():
        v = versions[calls[0]]
        calls[0] += 1
        if v is None:
            raise OSError("dictionary unavailable")  # made-up failure for the test
        return spark.createDataFrame([(w,) for w in v], "word string")

    table = RefreshingTable(load, max_age_s=300, clock=lambda: now[0])

    def words():
        return sorted(r.word for r in table.get().collect())

    assert words() == ["a"]
    now[0] = 299
    assert words() == ["a"] and calls[0] == 1
    now[0] = 300
    assert words() == ["a", "b"]
    now[0] = 600
    assert words() == ["a", "b"] and table.last_error.startswith("OSError")
    now[0] = 900
    assert words() == ["c"] and table.last_error is None


def test_watch_term_daily_equals_snapshot_matches_per_day(spark, data_root, scratch):
    from logloom.plans import text_jobs

    src = os.path.join(data_root, "sf0.001")
    got = jobs.watch_term_daily(spark, src, os.path.join(scratch, "job"))
    msgs = read_table(spark, src, "comments").dropDuplicates(["msg_id"]).select("msg_id", "sent_ts")
    per_day = (
        text_jobs.term_dictionary_refresh(spark, src).join(msgs, "msg_id")
        .groupBy(F.date_format("sent_ts", "yyyyMM").alias("month"), F.to_date("sent_ts").alias("day"), "word")
        .agg(F.count("*").alias("count"))
    )
    assert _rows(got.select("month", "day", "word", "count")) == _rows(per_day)
    daily = jobs.term_daily_upsert(spark, src, os.path.join(scratch, "job2"))
    assert _rows(daily) == _rows(text_jobs.term_daily_counts(spark, src))


def test_stream_stitch_equals_batch_stitch(spark, data_root, scratch):
    from logloom.plans import record_jobs

    src = os.path.join(data_root, "sf0.01")
    streamed = jobs.tagged_stitch_stream(spark, src, os.path.join(scratch, "job"), show=False)
    assert _rows(streamed) == _rows(record_jobs.tagged_stitch(spark, src, show=False))


def test_stream_over_an_empty_table_returns_no_rows(spark, scratch):
    from logloom.sources.tables import SCHEMAS

    data = os.path.join(scratch, "data")
    spark.createDataFrame([], SCHEMAS["news_lines"]).write.parquet(os.path.join(data, "news_lines.parquet"))
    out = jobs.batch_word_count(spark, data, os.path.join(scratch, "job"), show=False)
    assert out.columns == ["batch_end", "word", "count"] and out.count() == 0


def _access_line(ts):
    """A made-up access-log line for the tests, with its own time written at +0000."""
    return f'192.0.2.1 - - 200 10 5 [{ts:%d/%b/%Y:%H:%M:%S} +0000] "GET /x HTTP/1.1" "-" "curl/8"'


def test_stream_watermark_drops_only_closed_minutes(spark, scratch):
    import datetime as dt

    from logloom.plans import access_jobs
    from logloom.sources.tables import SCHEMAS

    base = dt.datetime(2024, 2, 20, 0, 0, 0)
    # (arrival minute, request time offset in seconds)
    arrivals = [(0, 10), (0, 20), (1, 900), (2, 180), (2, 360), (2, 910), (3, 299), (3, 301), (4, 1500), (5, 870)]
    rows = [
        (i, "web-access", 0, i, None, _access_line(base + dt.timedelta(seconds=t)),
         base + dt.timedelta(minutes=m, seconds=30))
        for i, (m, t) in enumerate(arrivals)
    ]
    data = os.path.join(scratch, "data")
    folder = os.path.join(data, "access_records.parquet")
    df = spark.createDataFrame(rows, SCHEMAS["access_records"])
    for m in sorted({m for m, _ in arrivals}):  # one file per arrival minute, in order
        df.where(F.minute("ingest_ts") == m).coalesce(1).write.mode("append").parquet(folder)
    streamed = {r.window_start: r.requests for r in jobs.watermarked_minute_counts(
        spark, data, os.path.join(scratch, "job"), max_files_per_trigger=1).collect()}
    exact = {r.window_start: r.requests for r in access_jobs.watermarked_minute_counts(spark, data).collect()}
    dropped = spark.read.parquet(os.path.join(scratch, "job", "dropped")).first().dropped
    # Every record is either counted or reported as dropped.
    assert sum(streamed.values()) + dropped == len(arrivals)
    # Spark's watermark trails the exact arrival-minute one, so it never drops more.
    assert all(streamed.get(w, 0) >= n for w, n in exact.items())
    # The record of 00:04:59 arriving after 00:15:00 was seen is late in both forms.
    assert dropped >= 1 and base.replace(minute=4) not in streamed


def test_log_monitor_restart_adds_each_error_once(spark, data_root, scratch):
    src = os.path.join(data_root, "sf0.001")
    data = os.path.join(scratch, "data")
    # Files arrive in order: split the table at the median arrival time.
    lines = read_table(spark, src, "app_log_lines")
    cut = lines.selectExpr("percentile(unix_micros(arrived_ts), 0.5)").first()[0]
    folder = os.path.join(data, "app_log_lines.parquet")
    steps = [lines.where(F.unix_micros("arrived_ts") <= cut), lines.where(F.unix_micros("arrived_ts") > cut)]
    root = os.path.join(scratch, "job")
    _append(steps[0], folder)
    first = jobs.log_monitor(spark, data, root, show=False).count()
    again = jobs.log_monitor(spark, data, root, show=False).count()  # restart, nothing new
    _append(steps[1], folder)
    final = jobs.log_monitor(spark, data, root, show=False)
    want = oracle.duck(src).sql(QUERIES["log_monitor"])
    assert first == again
    assert _rows(final) == oracle.norm_rows(want.fetchall())


def _halves(spark, data_root, scratch, table, time_col):
    """A copy of a table as a folder of two files, the newer half first, and a function that adds the older half."""
    rows = spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet")
    middle = rows.selectExpr(f"percentile_approx(unix_micros({time_col}), 0.5)").first()[0]
    newer = f"unix_micros({time_col}) > {middle}"
    folder = os.path.join(scratch, "data", f"{table}.parquet")
    rows.where(newer).coalesce(1).write.parquet(folder)
    return os.path.join(scratch, "data"), lambda: rows.where(f"not ({newer})").coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("job, table, time_col, others", [
    ("batch_word_count", "news_lines", "arrived_ts", []),
    ("sliding_word_count", "news_lines", "arrived_ts", []),
    ("saved_batch_word_count", "news_lines", "arrived_ts", []),
    ("topic_word_count", "comments", "sent_ts", []),
    ("log_level_running", "app_log_lines", "arrived_ts", []),
    ("log_monitor", "app_log_lines", "arrived_ts", []),
    ("term_daily_upsert", "comments", "sent_ts", ["lexicon", "watch_terms"]),
    ("watch_term_daily", "comments", "sent_ts", ["lexicon", "watch_terms"]),
])
def test_older_rows_count_after_newer_ones_and_a_restart(spark, data_root, scratch, job, table, time_col, others):
    from logloom.streaming import jobs

    data, add_older = _halves(spark, data_root, scratch, table, time_col)
    for other in others:
        spark.read.parquet(f"{data_root}/sf0.001/{other}.parquet").write.parquet(f"{data}/{other}.parquet")
    run = getattr(jobs, job)
    run(spark, data, root=f"{scratch}/late").count()
    add_older()
    late = run(spark, data, root=f"{scratch}/late")
    whole = run(spark, f"{data_root}/sf0.001", root=f"{scratch}/whole")
    assert sorted(map(str, late.collect())) == sorted(map(str, whole.collect()))


def test_month_tables_are_replaced_by_a_second_run(spark, data_root, scratch):
    from logloom.streaming.jobs import term_monthly_tables

    first = sorted(term_monthly_tables(spark, f"{data_root}/sf0.001", root=scratch).collect())
    assert first and sorted(term_monthly_tables(spark, f"{data_root}/sf0.001", root=scratch).collect()) == first


def test_a_month_table_without_new_totals_stays(spark, scratch):
    daily = lambda *rows: spark.createDataFrame(rows, "day string, word string, count long").withColumn("day", F.to_date("day"))
    jobs.route_month_tables(spark, daily(("2024-02-29", "a", 3), ("2024-03-01", "a", 1)), f"{scratch}/t")
    routed = jobs.route_month_tables(spark, daily(("2024-03-01", "a", 2)), f"{scratch}/t")
    assert {(r["table_name"], r["count"]) for r in routed.collect()} == {("word_count_202402", 3), ("word_count_202403", 2)}


def test_words_of_a_text_folder(spark, scratch):
    from logloom.streaming.jobs import batch_word_count

    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "w") as out:
        out.write("one two\ntwo\n")
    lines = spark.readStream.text(f"{scratch}/in").selectExpr("value as line", "timestamp'2024-03-01 00:00:01' as arrived_ts")
    assert {r["word"]: r["count"] for r in batch_word_count(spark, "", root=f"{scratch}/out", source=lines).collect()} == {"one": 1, "two": 2}
