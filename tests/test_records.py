"""Tagged records, profile lines, app-log lines and visit documents.

The records, lines and documents below are made up for the tests.
"""

import json

from pyspark.sql import functions as F

from logloom.operators import applog, visits
from logloom.plans import applog_jobs


def test_app_log_parse_keeps_fields_exactly(spark):
    rows = [("f", 1, "[error]\tmain\tDate:20240220102518"), ("f", 2, "[ERROR]\tmain\tDate:20240220102518\r"),
            ("f", 3, ""), ("f", 4, "[info] main Date:20240220102518"), ("f", 5, " [warn]\tx\ty\tfree text")]
    df = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    got = {r.line_no: r for r in applog.parse_lines(df).collect()}
    assert got[1].status == "ok" and got[1].content == "Date:20240220102518"
    assert got[2].content.endswith("\r")
    assert got[3].reason == got[4].reason == "too_few_fields"
    assert got[5].log_level == " [warn]" and got[5].content == "y"
    kept = applog.filter_levels(applog.parsed_ok(df)).collect()
    assert [r.line_no for r in kept] == [1]
    timed = df.withColumn("t", applog.line_time(F.get(F.split("line", "\t"), 2))).collect()
    assert timed[0].t is not None and timed[1].t is None


def test_extra_fields_and_typed_docs(spark):
    rows = [
        ("a", '{"bikeId":"93465658","ver":"3.1.2","net":"5g","battery":80,"coupon":{"code":"Q1"},"tags":[1]}'),
        ("b", '{"bikeId":93465658,"ver":3,"battery":"80","note":null}'),
        ("c", '{"bikeId":"1"'), ("d", None), ("e", "[1,2]"), ("f", '{"a":1} trailing'),
    ]
    df = spark.createDataFrame(rows, "_id string, extra string").select(
        "_id", F.lit(None).cast("string").alias("openid"), F.lit("p").alias("page"),
        F.current_timestamp().alias("visit_ts"), F.lit(1.0).alias("lat"), F.lit(2.0).alias("lng"), "extra")
    fields = {(r.field, r.kind): r.docs for r in visits.extra_fields(df).collect()}
    assert fields[("bikeId", "string")] == 1 and fields[("bikeId", "number")] == 1
    assert fields[("note", "null")] == 1 and fields[("coupon", "object")] == 1 and fields[("tags", "array")] == 1
    assert ("a", "number") not in fields
    typed = {r._id: r for r in visits.typed_docs(df).collect()}
    assert (typed["a"].bike_id, typed["a"].ver, typed["a"].battery, typed["a"].coupon_code) == ("93465658", "3.1.2", 80, "Q1")
    assert (typed["b"].bike_id, typed["b"].ver, typed["b"].battery) == ("93465658", None, None)
    assert typed["c"].parse_ok is False and typed["d"].parse_ok is True and typed["e"].parse_ok is False
    assert typed["f"].parse_ok is False


def test_extra_is_exactly_one_json_object(spark):
    from pyspark.sql import functions as F

    from logloom.operators.visits import parse_extra

    cases = {'{"a":1}': True, '\n{"a":1}\n': True, '{}': True, '{"a":1} x}': False, '{"a":1},{"b":2}': False, '{"a":1}{"b":2}': False,
             '[1]': False, '1': False, '': False, '{"a":1': False, '{"a":1}],[{"b":2}': False}
    rows = spark.createDataFrame([(k,) for k in cases], "t string")
    assert {r[0]: r[1] for r in rows.select("t", parse_extra(F.col("t")).isNotNull()).collect()} == cases


def test_log_rejects_and_preview(spark, scratch, capsys):
    rows = [("a.log", 1, "[info]\tf\tDate:20240220000000"), ("a.log", 2, "[warn]\tg"), ("a.log", 3, ""), ("a.log", 4, None), ("b.log", 1, "[error]\tf\tx\ty")]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string").withColumn("arrived_ts", F.lit("2024-02-20 00:00:00").cast("timestamp"))
    lines.write.parquet(f"{scratch}/app_log_lines.parquet")
    rejects = applog_jobs.app_log_rejects(spark, scratch).collect()
    assert sorted((r.file_name, r.line_no, r.reason, r.line) for r in rejects) == [("a.log", n, "too_few_fields", line) for _, n, line in rows[1:4]]
    preview = applog_jobs.log_preview(spark, scratch, n=1).collect()
    assert len(preview) == 1 and preview[0].log_level in ("[info]", "[error]")
    assert "log_level" in capsys.readouterr().out
    assert {r.log_level for r in applog_jobs.log_preview(spark, scratch, show=False).collect()} == {"[info]", "[error]"}
