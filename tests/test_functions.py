"""Column expressions: word splitting, field splitting, access-log parsing, agent rules."""

import re
from pyspark.sql import functions as F
from logloom.operators import access as acc


def jvm_split(text: str, sep: str) -> list[str]:
    """String.split(regex) of the JVM: trailing empty strings removed, [""] for ""."""
    if text == "":
        return [""]
    parts = re.split(sep, text)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


# Access-log lines made up for the tests: one per layout case.
GOOD = '192.0.2.7 - - 200 512 31 [05/Mar/2023:08:09:10 +0800] "GET /shop/item?id=4 HTTP/1.1" "https://example.com/" "curl/8.0"'
LINES = {
    1: GOOD,
    2: GOOD.replace('"  "', '" "').replace('" "https', '"  "https'),  # two spaces between quoted fields
    3: GOOD.replace("+0800", "-0500"),
    4: GOOD.replace("05/Mar/2023", "30/Feb/2024"),  # impossible date: parses, ts_ms null
    5: GOOD.replace(" 512 ", " - "),  # bytes '-'
    6: GOOD.replace('"GET ', '"get '),
    7: GOOD[:60],  # cut off
    8: GOOD + "\r",  # trailing carriage return: not the layout in full
    9: "",
    10: None,
    11: GOOD.replace("GET /shop/item?id=4 HTTP/1.1", "GET /a b HTTP/1.1"),  # four request parts
    12: GOOD.replace("curl/8.0", "Mozilla/5.0 (Windows NT 10.0) Chrome/120.0 Safari/537.36"),
    13: GOOD.replace("+0800", "+0530").replace("05/Mar/2023:08:09:10", "29/Feb/2024:00:10:00"),
}


def _records(spark):
    return spark.createDataFrame([(k, v) for k, v in LINES.items()], "rec_id long, value string")


def test_normalize_and_rejects_partition_the_records(spark):
    norm = {r["rec_id"]: r for r in acc.normalize_access(_records(spark)).collect()}
    rejects = {r["rec_id"]: r["reason"] for r in acc.access_rejects(_records(spark)).collect()}
    assert set(norm) | set(rejects) == set(LINES) and not set(norm) & set(rejects)
    assert rejects == {7: "layout", 8: "layout", 9: "empty", 10: "null", 11: "layout"}
    one = norm[1]
    assert (one.remote_ip, one.status, one.bytes, one.handle_time, one.ts_ms) == ("192.0.2.7", 200, 512, 31, 1677974950000)
    assert (one.method, one.path, one.protocol, one.referrer) == ("GET", "/shop/item", "HTTP/1.1", "https://example.com/")
    assert (one.os, one.browser) == ("Unknown", "Unknown")
    assert norm[2].ts_ms == one.ts_ms
    assert norm[3].ts_ms == one.ts_ms + 13 * 3600 * 1000
    assert norm[4].ts_ms is None
    assert norm[5].bytes is None
    assert norm[6].method == "get"
    assert (norm[12].os, norm[12].browser) == ("Windows", "Chrome")
    # 2024-02-29 00:10 at +05:30 is 2024-02-28 18:40 UTC.
    assert norm[13].ts_ms == 1709145600000


def test_lines_hold_the_thirteen_fields_and_rejects_keep_columns(spark):
    norm = acc.normalize_access(_records(spark))
    want = {r["rec_id"]: ["-" if r[c] is None else str(r[c]) for c in acc.ACCESS_FIELDS] for r in norm.collect()}
    assert {r["rec_id"]: r["line"].split("\t") for r in acc.as_tsv(norm).collect()} == want
    marked = _records(spark).withColumn("arrival", F.col("rec_id") * 10)
    kept = acc.access_rejects(marked, keep=("arrival",)).collect()
    assert {(r["rec_id"], r["arrival"]) for r in kept} == {(k, 10 * k) for k in (7, 8, 9, 10, 11)}


def test_agent_rules_first_match_wins(spark):
    from logloom.functions.access import browser_family, os_family

    agents = {
        "Mozilla/5.0 (Windows NT 10.0; Win64; x64) AppleWebKit/537.36 Chrome/121 Safari/537.36 Edg/121": ("Windows", "Edge"),
        "Mozilla/5.0 (Linux; Android 14) Chrome/120 Mobile Safari/537.36": ("Android", "Chrome"),
        "Mozilla/5.0 (iPhone; CPU iPhone OS 16_6 like Mac OS X) Version/17 Mobile Safari/604.1": ("iOS", "Safari"),
        "Mozilla/5.0 (Macintosh; Intel Mac OS X 13_6) Firefox/121.0": ("macOS", "Firefox"),
        "Mozilla/5.0 (X11; Linux x86_64) OPR/106": ("Linux", "Opera"),
        "Mozilla/5.0 (Linux; Android 13) SamsungBrowser/23.0 Chrome/115 Safari/537.36": ("Android", "Samsung Internet"),
        "Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko": ("Windows", "Internet Explorer"),
        "": ("Unknown", "Unknown"),
        "-": ("Unknown", "Unknown"),
    }
    df = spark.createDataFrame([(a,) for a in agents], "agent string")
    got = {r[0]: (r[1], r[2]) for r in df.select("agent", os_family("agent"), browser_family("agent")).collect()}
    assert got == agents


def test_field_split_has_thirteen_fields_per_record(spark):
    norm = acc.normalize_access(_records(spark))
    fields = acc.explode_fields(norm)
    assert fields.count() == 13 * norm.count()
    row4 = {r.pos: r.field for r in fields.where(F.col("rec_id") == 4).collect()}
    assert row4[6] == "-" and row4[0] == "192.0.2.7"
