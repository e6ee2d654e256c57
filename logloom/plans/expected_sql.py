"""SQL (DuckDB dialect) stating what the jobs return, used as their tests.

Each statement runs over the raw tables registered as views under their own names.
Timestamps are returned as UTC wall-clock ``TIMESTAMP`` values.  Jobs that need a
dictionary walk (segmentation), a sketch, an iteration or a model have no entry here;
their tests check them against brute-force versions instead.
"""

from __future__ import annotations

# Access-log line layout (RE2 syntax, same groups as the Spark pattern).
_ACCESS_PATTERN = (
    r'^([^ ]+) ([^ ]+) ([^ ]+) (\d+) (\d+|-) (\d+) '
    r'\[(\d{2})/([A-Za-z]{3})/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] '
    r'"([^" ]*) ([^" ]*) ([^" ]*)" +"([^"]*)" +"([^"]*)"$'
)
_GROUP_NAMES = (
    "['ip','ident','usr','status','bytes','ms','dd','mon','yyyy','hh','mi','ss','sgn','zh','zm',"
    "'method','target','protocol','referrer','agent']"
)
_MONTHS = "['Jan','Feb','Mar','Apr','May','Jun','Jul','Aug','Sep','Oct','Nov','Dec']"

NORMALIZED_ACCESS_SQL = f"""
SELECT rec_id, ingest_ts,
  g.ip AS remote_ip, g.ident AS ident, g.usr AS auth_user,
  TRY_CAST(g.status AS INTEGER) AS status,
  CASE WHEN g.bytes = '-' THEN NULL ELSE TRY_CAST(g.bytes AS BIGINT) END AS bytes,
  TRY_CAST(g.ms AS BIGINT) AS handle_time,
  CASE WHEN list_position({_MONTHS}, g.mon) IS NOT NULL AND CAST(g.hh AS INT) < 24
        AND CAST(g.mi AS INT) < 60 AND CAST(g.ss AS INT) < 60 AND CAST(g.zm AS INT) < 60
    THEN epoch_ms(try_strptime(g.yyyy || '-' || lpad(CAST(list_position({_MONTHS}, g.mon) AS VARCHAR), 2, '0')
                               || '-' || g.dd || ' ' || g.hh || ':' || g.mi || ':' || g.ss, '%Y-%m-%d %H:%M:%S'))
         - (CASE WHEN g.sgn = '-' THEN -1 ELSE 1 END) * (CAST(g.zh AS BIGINT) * 60 + CAST(g.zm AS BIGINT)) * 60000
  END AS ts_ms,
  g.method AS method, split_part(g.target, '?', 1) AS path, g.protocol AS protocol, g.referrer AS referrer,
  CASE WHEN contains(g.agent, 'Windows NT') THEN 'Windows'
       WHEN contains(g.agent, 'Android') THEN 'Android'
       WHEN contains(g.agent, 'iPhone') OR contains(g.agent, 'iPad') THEN 'iOS'
       WHEN contains(g.agent, 'Mac OS X') THEN 'macOS'
       WHEN contains(g.agent, 'Linux') THEN 'Linux'
       ELSE 'Unknown' END AS os,
  CASE WHEN contains(g.agent, 'Edg/') THEN 'Edge'
       WHEN contains(g.agent, 'OPR/') OR contains(g.agent, 'Opera') THEN 'Opera'
       WHEN contains(g.agent, 'SamsungBrowser/') THEN 'Samsung Internet'
       WHEN contains(g.agent, 'Chrome/') THEN 'Chrome'
       WHEN contains(g.agent, 'Firefox/') THEN 'Firefox'
       WHEN contains(g.agent, 'Safari/') THEN 'Safari'
       WHEN contains(g.agent, 'Trident/') THEN 'Internet Explorer'
       ELSE 'Unknown' END AS browser,
  g.agent AS agent
FROM (
  SELECT rec_id, ingest_ts, regexp_extract(value, '{_ACCESS_PATTERN}', {_GROUP_NAMES}) AS g
  FROM access_records
  WHERE regexp_full_match(value, '{_ACCESS_PATTERN}')
)
"""

_NORM = f"WITH norm AS ({NORMALIZED_ACCESS_SQL})"
_TIMED = _NORM + ", timed AS (SELECT *, CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day FROM norm WHERE ts_ms IS NOT NULL)"
_FIELDS = "remote_ip, ident, auth_user, status, bytes, handle_time, ts_ms, method, path, protocol, referrer, os, browser"


def _ts_floor_ms(expr: str, width_ms: int) -> str:
    return f"make_timestamp(({expr} // {width_ms}) * {width_ms} * 1000)"


def _words(text: str) -> str:
    """Word list of a line: JVM split at single spaces (see ``functions.text.split_words``)."""
    return (f"CASE WHEN {text} = '' THEN [''] WHEN rtrim({text}, ' ') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(rtrim({text}, ' '), ' ') END")


def _split_drop_trailing(text: str, sep: str = ",") -> str:
    return (f"CASE WHEN {text} = '' THEN [''] WHEN regexp_replace({text}, '{sep}+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({text}, '{sep}+$', ''), '{sep}') END")


ACCESS_NORMALIZE_SQL = f"{_NORM} SELECT rec_id, {_FIELDS} FROM norm"

ACCESS_REJECTS_SQL = f"""
SELECT rec_id,
  CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty' ELSE 'layout' END AS reason, value
FROM access_records
WHERE value IS NULL OR NOT regexp_full_match(value, '{_ACCESS_PATTERN}')
"""

ACCESS_REJECTS_DAILY_SQL = f"""
SELECT CAST(timezone('UTC', ingest_ts) AS DATE) AS day,
  CASE WHEN value IS NULL THEN 'null' WHEN value = '' THEN 'empty' ELSE 'layout' END AS reason, count(*) AS records
FROM access_records
WHERE value IS NULL OR NOT regexp_full_match(value, '{_ACCESS_PATTERN}')
GROUP BY 1, 2
"""

USER_AGENT_FAMILY_SQL = f"{_NORM} SELECT agent, any_value(os) AS os, any_value(browser) AS browser, count(*) AS requests FROM norm GROUP BY agent"

ACCESS_FIELD_SPLIT_SQL = f"""{_NORM}
SELECT rec_id, CAST(i AS INTEGER) AS pos, l[i + 1] AS field FROM (
  SELECT rec_id, [remote_ip, ident, auth_user, coalesce(CAST(status AS VARCHAR), '-'), coalesce(CAST(bytes AS VARCHAR), '-'),
          coalesce(CAST(handle_time AS VARCHAR), '-'), coalesce(CAST(ts_ms AS VARCHAR), '-'), method, path, protocol,
          referrer, os, browser] AS l
  FROM norm) CROSS JOIN range(13) t(i)
"""

ACCESS_FIELD_COUNTS_SQL = f"""{_NORM}
SELECT make_timestamp((epoch_us(ingest_ts) // 2000000 + 1) * 2000000) AS batch_end, count(*) * 13 AS fields
FROM norm GROUP BY 1
"""

TOPIC_RECORD_DECODE_SQL = "SELECT topic, kafka_partition, kafka_offset, key, value FROM access_records"

ACCESS_DUPLICATE_LINES_SQL = """
SELECT value, count(*) AS copies, timezone('UTC', min(ingest_ts)) AS first_ingest, timezone('UTC', max(ingest_ts)) AS last_ingest
FROM access_records WHERE value IS NOT NULL AND value <> '' GROUP BY value HAVING count(*) >= 2
"""

ACCESS_LINE_RUNNING_SQL = "SELECT value AS line, count(*) AS count FROM access_records WHERE value IS NOT NULL GROUP BY value"

PV_RUNNING_PUBLISH_SQL = "SELECT 'accesslog_analysis_total_pv' AS key, CAST(count(*) AS VARCHAR) AS value FROM access_records"

HOURLY_PV_UV_SQL = f"""{_NORM}
SELECT {_ts_floor_ms('ts_ms', 3600000)} AS hour_start, count(*) AS pv, count(DISTINCT remote_ip) AS uv
FROM norm WHERE ts_ms IS NOT NULL GROUP BY 1
"""

DAILY_PATH_PV_UV_SQL = f"{_TIMED} SELECT day, path, count(*) AS pv, count(DISTINCT remote_ip) AS uv FROM timed GROUP BY day, path"

STATUS_BY_PATH_DAILY_SQL = f"""{_TIMED}
SELECT day, path, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 400 AND 499) AS client_errors,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS server_errors
FROM timed GROUP BY day, path
"""

TOP_PATHS_DAILY_SQL = f"""{_TIMED}
SELECT day, CAST(rank AS INTEGER) AS rank, path, pv FROM (
  SELECT day, path, pv, row_number() OVER (PARTITION BY day ORDER BY pv DESC, path ASC) AS rank
  FROM (SELECT day, path, count(*) AS pv FROM timed GROUP BY day, path)) WHERE rank <= 10
"""

TOP_CLIENT_IPS_DAILY_SQL = f"""{_TIMED}
SELECT day, CAST(rank AS INTEGER) AS rank, remote_ip, requests, requests / CAST(total AS DOUBLE) AS share FROM (
  SELECT day, remote_ip, requests, sum(requests) OVER (PARTITION BY day) AS total,
         row_number() OVER (PARTITION BY day ORDER BY requests DESC, remote_ip ASC) AS rank
  FROM (SELECT day, remote_ip, count(*) AS requests FROM timed GROUP BY day, remote_ip)) WHERE rank <= 10
"""

STATUS_CLASS_WINDOWS_SQL = f"""{_NORM}
SELECT {_ts_floor_ms('ts_ms', 300000)} AS window_start, left(CAST(status AS VARCHAR), 1) || 'xx' AS status_class,
  count(*) AS requests
FROM norm WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""

ERROR_RATE_SPIKES_SQL = f"""{_NORM}
SELECT * FROM (
  SELECT {_ts_floor_ms('ts_ms', 60000)} AS minute_start, count(*) AS requests,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors,
    count(*) FILTER (WHERE status BETWEEN 500 AND 599) / CAST(count(*) AS DOUBLE) AS share
  FROM norm WHERE ts_ms IS NOT NULL GROUP BY 1) WHERE requests >= 50 AND share >= 0.2
"""

BYTES_LATENCY_BY_PATH_SQL = f"""{_NORM}
SELECT path, count(*) AS requests, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes,
  CAST(avg(handle_time) AS DOUBLE) AS avg_ms, max(handle_time) AS max_ms
FROM norm GROUP BY path
"""

LATENCY_QUANTILES_EXACT_SQL = f"""{_NORM}
, ranked AS (
  SELECT path, handle_time, row_number() OVER (PARTITION BY path ORDER BY handle_time) AS r,
         count(*) OVER (PARTITION BY path) AS n
  FROM norm)
SELECT path, any_value(n) AS n,
  min(handle_time) FILTER (WHERE r * 100 >= n * 50) AS p50,
  min(handle_time) FILTER (WHERE r * 100 >= n * 95) AS p95,
  min(handle_time) FILTER (WHERE r * 100 >= n * 99) AS p99
FROM ranked GROUP BY path
"""

REFERRER_HOST_COUNTS_SQL = f"""{_NORM}
SELECT CASE WHEN contains(referrer, '://') THEN lower(regexp_extract(referrer, '://([^/?:]*)', 1)) ELSE '' END AS host,
  count(*) AS requests, count(DISTINCT remote_ip) AS clients
FROM norm WHERE referrer <> '-' AND referrer <> '' GROUP BY 1
"""

REQUEST_RATE_BURSTS_SQL = f"""{_NORM}
SELECT remote_ip, {_ts_floor_ms('ts_ms', 60000)} AS minute_start, count(*) AS requests, count(DISTINCT path) AS paths
FROM norm WHERE ts_ms IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 30
"""

AGENT_FAMILY_DAILY_SQL = f"""{_TIMED}
SELECT day, os, browser, count(*) AS requests, count(DISTINCT remote_ip) AS clients FROM timed GROUP BY day, os, browser
"""

IP_FIRST_LAST_SEEN_SQL = f"""{_NORM}
SELECT remote_ip, make_timestamp(min(ts_ms) * 1000) AS first_seen, make_timestamp(max(ts_ms) * 1000) AS last_seen,
  count(*) AS requests, count(DISTINCT path) AS paths
FROM norm WHERE ts_ms IS NOT NULL GROUP BY remote_ip
"""

RUNNING_UV_STREAM_SQL = f"{_TIMED} SELECT day, count(DISTINCT remote_ip) AS uv FROM timed GROUP BY day"

ACCESS_HOURLY_ROLLUP_SQL = f"""{_NORM}
SELECT {_ts_floor_ms('ts_ms', 3600000)} AS hour_start, path, count(*) AS requests,
  count(*) FILTER (WHERE status BETWEEN 500 AND 599) AS errors, CAST(coalesce(sum(bytes), 0) AS BIGINT) AS total_bytes
FROM norm WHERE ts_ms IS NOT NULL GROUP BY 1, 2
"""

ACCESS_PARTITIONED_STORE_SQL = f"""{_NORM}
SELECT CAST(make_timestamp(ts_ms * 1000) AS DATE) AS day, count(*) AS records FROM norm GROUP BY 1
"""

VISITOR_SESSIONS_SQL = f"""{_NORM}
, ordered AS (
  SELECT remote_ip, ts_ms, path,
    CASE WHEN lag(ts_ms) OVER (PARTITION BY remote_ip ORDER BY ts_ms, rec_id) IS NULL
           OR ts_ms - lag(ts_ms) OVER (PARTITION BY remote_ip ORDER BY ts_ms, rec_id) > 1800000 THEN 1 ELSE 0 END AS new_s,
    rec_id
  FROM norm WHERE ts_ms IS NOT NULL),
numbered AS (
  SELECT *, sum(new_s) OVER (PARTITION BY remote_ip ORDER BY ts_ms, rec_id ROWS UNBOUNDED PRECEDING) AS s FROM ordered)
SELECT remote_ip, make_timestamp(min(ts_ms) * 1000) AS session_start, make_timestamp(max(ts_ms) * 1000) AS session_end,
  count(*) AS hits, count(DISTINCT path) AS paths
FROM numbered GROUP BY remote_ip, s
"""

PATH_TRANSITIONS_SQL = f"""{_NORM}
, nexts AS (
  SELECT path, ts_ms,
    lead(path) OVER (PARTITION BY remote_ip ORDER BY ts_ms, rec_id) AS next_path,
    lead(ts_ms) OVER (PARTITION BY remote_ip ORDER BY ts_ms, rec_id) AS next_ts
  FROM norm WHERE ts_ms IS NOT NULL)
SELECT path AS from_path, next_path AS to_path, count(*) AS transitions
FROM nexts WHERE next_ts IS NOT NULL AND next_ts - ts_ms <= 1800000 GROUP BY 1, 2
"""

WATERMARKED_MINUTE_COUNTS_SQL = f"""{_NORM}
, timed AS (
  SELECT (epoch_ms(ingest_ts) // 60000) AS arrival_minute, (ts_ms // 60000) * 60000 AS window_ms, ts_ms
  FROM norm WHERE ts_ms IS NOT NULL),
per_minute AS (SELECT arrival_minute, max(ts_ms) AS max_ts FROM timed GROUP BY 1),
marks AS (
  SELECT arrival_minute,
    max(max_ts) OVER (ORDER BY arrival_minute ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 600000 AS wm
  FROM per_minute)
SELECT make_timestamp(window_ms * 1000) AS window_start, count(*) AS requests
FROM timed JOIN marks USING (arrival_minute)
WHERE wm IS NULL OR window_ms + 60000 > wm
GROUP BY 1
"""

# ---------------------------------------------------------------------------
# Application logs
# ---------------------------------------------------------------------------

_DISTINCT_LOG = "WITH lines AS (SELECT DISTINCT ON (file_name, line_no) * FROM app_log_lines)"

APP_LOG_PARSE_SQL = """
SELECT file_name, line_no,
  CASE WHEN len(p) >= 3 THEN 'ok' ELSE 'rejected' END AS status,
  CASE WHEN len(p) >= 3 THEN NULL ELSE 'too_few_fields' END AS reason,
  CASE WHEN len(p) >= 3 THEN p[1] END AS log_level,
  CASE WHEN len(p) >= 3 THEN p[2] END AS method,
  CASE WHEN len(p) >= 3 THEN p[3] END AS content
FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS p FROM app_log_lines)
"""

APP_LOG_LEVEL_FILTER_SQL = f"SELECT file_name, line_no, log_level, method, content FROM ({APP_LOG_PARSE_SQL}) WHERE status = 'ok' AND log_level = '[error]'"

LOG_MONITOR_SQL = f"""{_DISTINCT_LOG}
SELECT file_name, line_no, p[1] AS log_level, p[2] AS method, p[3] AS content
FROM (SELECT file_name, line_no, string_split(line, chr(9)) AS p FROM lines)
WHERE len(p) >= 3 AND p[1] = '[error]'
"""

LOG_LEVEL_RUNNING_SQL = f"{_DISTINCT_LOG} SELECT split_part(line, chr(9), 1) AS log_level, count(*) AS count FROM lines GROUP BY 1"

LOG_LEVEL_SLIDING_SQL = f"""{_DISTINCT_LOG}
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 4000000) AS window_end, log_level, count(*) AS count
FROM (
  SELECT split_part(line, chr(9), 1) AS log_level, (epoch_us(arrived_ts) // 2000000) * 2000000 - k * 2000000 AS s
  FROM lines CROSS JOIN range(2) t(k))
GROUP BY 1, 2, 3
"""

_TIMED_LOG = f"""{_DISTINCT_LOG}
, parsed AS (SELECT arrived_ts, string_split(line, chr(9)) AS p FROM lines),
timed AS (
  SELECT arrived_ts, p[1] AS log_level, p[2] AS method,
    try_strptime(substr(p[3], 6), '%Y%m%d%H%M%S') AS line_ts
  FROM parsed WHERE len(p) >= 3 AND regexp_full_match(p[3], 'Date:[0-9]{{14}}')
    AND CAST(substr(p[3], 18, 2) AS INT) < 60)
"""

LOG_LEVEL_METHOD_HOURLY_SQL = f"""{_TIMED_LOG}
SELECT date_trunc('hour', line_ts) AS hour_start, log_level, method, count(*) AS lines
FROM timed WHERE line_ts IS NOT NULL GROUP BY 1, 2, 3
"""

LOG_ARRIVAL_LAG_SQL = f"""{_TIMED_LOG}
SELECT CAST(timezone('UTC', arrived_ts) AS DATE) AS day, count(*) AS lines,
  count(*) FILTER (WHERE lag_s > 900) AS late_lines, max(lag_s) AS max_lag_s
FROM (SELECT arrived_ts, CAST(floor((epoch_us(arrived_ts) - epoch_us(line_ts)) / 1000000.0) AS BIGINT) AS lag_s
      FROM timed WHERE line_ts IS NOT NULL)
GROUP BY 1
"""

LOG_ERROR_BURSTS_SQL = f"""{_TIMED_LOG}
SELECT date_trunc('minute', line_ts) AS minute_start, count(*) AS errors, count(DISTINCT method) AS methods
FROM timed WHERE line_ts IS NOT NULL AND lower(log_level) = '[error]'
GROUP BY 1 HAVING count(*) >= 8
"""

# ---------------------------------------------------------------------------
# Feed lines and messages
# ---------------------------------------------------------------------------

_TOKENS = f"WITH tokens AS (SELECT file_name, line_no, arrived_ts, unnest({_words('line')}) AS word FROM news_lines)"

BATCH_WORD_COUNT_SQL = f"""{_TOKENS}
SELECT make_timestamp((epoch_us(arrived_ts) // 2000000 + 1) * 2000000) AS batch_end, word, count(*) AS count
FROM tokens GROUP BY 1, 2
"""

SAVED_BATCH_WORD_COUNT_SQL = f"""{_TOKENS}
SELECT (epoch_us(arrived_ts) // 2000000 + 1) * 2000 AS batch_ms, word, count(*) AS count FROM tokens GROUP BY 1, 2
"""

RUNNING_WORD_COUNT_SQL = f"{_TOKENS} SELECT word, count(*) AS count FROM tokens GROUP BY word"

_SLIDING = f"""{_TOKENS}
, sliding AS (
  SELECT make_timestamp(s) AS window_start, make_timestamp(s + 30000000) AS window_end, word, count(*) AS count
  FROM (SELECT word, (epoch_us(arrived_ts) // 10000000) * 10000000 - k * 10000000 AS s
        FROM tokens CROSS JOIN range(3) t(k))
  GROUP BY 1, 2, 3)
"""

SLIDING_WORD_COUNT_SQL = f"{_SLIDING} SELECT * FROM sliding"

TOP_WORDS_SLIDING_SQL = f"""{_SLIDING}
SELECT window_start, CAST(rank AS INTEGER) AS rank, word, count FROM (
  SELECT window_start, word, count,
    row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word ASC) AS rank
  FROM sliding WHERE word <> '') WHERE rank <= 3
"""

WORD_FILE_FREQUENCY_SQL = f"""{_TOKENS}
SELECT word, count(DISTINCT file_name) AS files, count(DISTINCT (file_name, line_no)) AS lines, count(*) AS occurrences
FROM tokens GROUP BY word
"""

_MESSAGES = "WITH msgs AS (SELECT DISTINCT ON (msg_id) * FROM comments)"

TOPIC_WORD_COUNT_SQL = f"""{_MESSAGES}
SELECT make_timestamp((epoch_us(sent_ts) // 2000000 + 1) * 2000000) AS batch_end, word, count(*) AS count
FROM (SELECT sent_ts, unnest({_words('body')}) AS word FROM msgs WHERE body IS NOT NULL)
GROUP BY 1, 2
"""

COMMENT_DUPLICATES_SQL = f"""{_MESSAGES}
SELECT body, count(*) AS messages, count(DISTINCT user_key) AS users, timezone('UTC', min(sent_ts)) AS first_ts
FROM msgs WHERE body IS NOT NULL AND body <> '' GROUP BY body HAVING count(*) >= 2
"""

COMMENT_USER_DAILY_SQL = f"""{_MESSAGES}
SELECT user_key, CAST(timezone('UTC', sent_ts) AS DATE) AS day, count(*) AS messages,
  count(*) FILTER (WHERE body IS NULL OR body = '') AS empty_messages,
  CAST(coalesce(sum(length(body)), 0) AS BIGINT) AS chars
FROM msgs GROUP BY 1, 2
"""

DICTIONARY_WORDS_SQL = """
SELECT DISTINCT word FROM watch_terms
WHERE word IS NOT NULL AND valid_from <= TIMESTAMPTZ '2024-03-10 00:00:00+00'
  AND (valid_to IS NULL OR valid_to > TIMESTAMPTZ '2024-03-10 00:00:00+00')
"""

# ---------------------------------------------------------------------------
# Visit documents
# ---------------------------------------------------------------------------

VISIT_PV_UV_SQL = "SELECT count(_id) AS pv, count(DISTINCT openid) AS uv FROM visit_docs"

VISIT_UV_WITH_ANONYMOUS_SQL = """
SELECT count(*) AS pv, count(DISTINCT openid) + max(CASE WHEN openid IS NULL THEN 1 ELSE 0 END) AS uv FROM visit_docs
"""

VISIT_COLLECTION_COPY_SQL = "SELECT _id, openid, page, timezone('UTC', visit_ts) AS visit_ts, lat, lng, extra FROM visit_docs"

VISIT_DAILY_ACTIVE_SQL = """
SELECT CAST(timezone('UTC', visit_ts) AS DATE) AS day, count(*) AS visits,
  count(DISTINCT openid) FILTER (WHERE openid <> '') AS visitors,
  count(*) FILTER (WHERE openid IS NULL OR openid = '') AS anonymous
FROM visit_docs GROUP BY 1
"""

VISIT_GRID_COUNTS_SQL = """
SELECT CAST(timezone('UTC', visit_ts) AS DATE) AS day, CAST(floor(lat * 100.0) AS INTEGER) AS cell_lat,
  CAST(floor(lng * 100.0) AS INTEGER) AS cell_lng, count(*) AS visits,
  count(DISTINCT openid) FILTER (WHERE openid <> '') AS visitors
FROM visit_docs WHERE lat IS NOT NULL AND lng IS NOT NULL AND NOT (lat = 0 AND lng = 0)
GROUP BY 1, 2, 3
"""

VISIT_PAGE_PATHS_SQL = """
SELECT page AS from_page, next_page AS to_page, count(*) AS steps, count(DISTINCT openid) AS visitors
FROM (SELECT openid, page, lead(page) OVER (PARTITION BY openid ORDER BY visit_ts, _id) AS next_page
      FROM visit_docs WHERE openid IS NOT NULL AND openid <> '')
WHERE next_page IS NOT NULL GROUP BY 1, 2
"""

# ---------------------------------------------------------------------------
# Tagged records and profile lines
# ---------------------------------------------------------------------------

_TAGGED = """
WITH split AS (
  SELECT rec_id, sent_ts, p,
    (value IS NULL OR value = '' OR len(p) < 3) AS short,
    coalesce(regexp_full_match(p[3], '-?[0-9]+'), false) AS good_tag
  FROM (SELECT rec_id, sent_ts, value, string_split(value, chr(9)) AS p FROM tagged_records)),
kinds AS (
  SELECT rec_id, sent_ts,
    CASE WHEN short OR NOT good_tag THEN 'rejected'
         WHEN TRY_CAST(p[3] AS HUGEINT) = 0 THEN 'address'
         WHEN TRY_CAST(p[3] AS HUGEINT) = 1 THEN 'phone' ELSE 'dropped' END AS kind,
    CASE WHEN short OR NOT good_tag THEN NULL ELSE p[1] END AS name,
    CASE WHEN short OR NOT good_tag THEN NULL ELSE p[2] END AS payload
  FROM split)
"""

TAGGED_SPLIT_SQL = _TAGGED + "SELECT rec_id, kind, name, payload FROM kinds"

TAGGED_STITCH_SQL = _TAGGED + """
, b AS (SELECT *, make_timestamp((epoch_us(sent_ts) // 2000000 + 1) * 2000000) AS batch_end FROM kinds)
SELECT a.batch_end, a.rec_id AS address_rec_id, p.rec_id AS phone_rec_id, a.name, a.payload AS address,
  p.payload AS phone, '姓名:' || a.name || ' ,地址:' || a.payload || ',电话:' || p.payload || ' ' AS label
FROM b a JOIN b p ON a.name = p.name AND a.batch_end = p.batch_end
WHERE a.kind = 'address' AND p.kind = 'phone'
"""

TAGGED_LATEST_PROFILE_SQL = _TAGGED + """
SELECT name,
  arg_max(payload, (sent_ts, rec_id)) FILTER (WHERE kind = 'address') AS address,
  arg_max(payload, (sent_ts, rec_id)) FILTER (WHERE kind = 'phone') AS phone,
  timezone('UTC', max(sent_ts)) AS updated_ts
FROM kinds WHERE kind IN ('address', 'phone') GROUP BY name
"""

TAGGED_PUBLISH_SQL = """
SELECT line_no, tag, key, key || chr(9) || payload || chr(9) || CAST(tag AS VARCHAR) AS value FROM (
  SELECT line_no, trim(p[2], ' ') AS key, t.tag, CASE WHEN t.tag = 0 THEN trim(p[4], ' ') ELSE trim(p[5], ' ') END AS payload
  FROM (SELECT line_no, string_split(line, ',') AS p FROM profile_lines) CROSS JOIN (VALUES (0), (1)) t(tag)
  WHERE len(p) >= 5 AND regexp_full_match(trim(p[1], ' '), '[0-9]+'))
"""

_PROFILE = f"""
WITH f AS (
  SELECT line_no, line, list_transform({_split_drop_trailing("line")}, lambda x: trim(x, ' ')) AS p FROM profile_lines),
checked AS (
  SELECT *, CASE WHEN line = '' THEN 'empty' WHEN len(p) <> 5 THEN 'field_count' WHEN p[1] = 'id' THEN 'header'
                 WHEN NOT regexp_full_match(p[1], '[0-9]+') THEN 'bad_id'
                 WHEN NOT regexp_full_match(p[3], '[0-9]+') THEN 'bad_age' END AS reason
  FROM f)
"""

PROFILE_REJECTS_SQL = _PROFILE + "SELECT line_no, reason, line FROM checked WHERE reason IS NOT NULL"

PROFILE_MERGE_BY_ID_SQL = _PROFILE + """
SELECT id, arg_max(p[2], line_no) AS name, arg_max(TRY_CAST(p[3] AS INTEGER), line_no) AS age,
  arg_max(p[4], line_no) AS city, arg_max(p[5], line_no) AS phone, max(line_no) AS line_no
FROM (SELECT *, TRY_CAST(p[1] AS BIGINT) AS id FROM checked WHERE reason IS NULL) WHERE id IS NOT NULL GROUP BY id
"""

DELIMITED_TO_JSON_SQL = f"""
SELECT line_no, to_json(struct_pack(id := p[1], name := p[2], age := p[3], city := p[4], phone := p[5])) AS json
FROM (SELECT line_no, {_split_drop_trailing('line')} AS p FROM profile_lines) WHERE len(p) >= 5
"""

QUERIES: dict[str, str] = {
    "access_normalize": ACCESS_NORMALIZE_SQL,
    "access_rejects": ACCESS_REJECTS_SQL,
    "access_rejects_daily": ACCESS_REJECTS_DAILY_SQL,
    "user_agent_family": USER_AGENT_FAMILY_SQL,
    "access_field_split": ACCESS_FIELD_SPLIT_SQL,
    "access_field_counts": ACCESS_FIELD_COUNTS_SQL,
    "topic_record_decode": TOPIC_RECORD_DECODE_SQL,
    "access_duplicate_lines": ACCESS_DUPLICATE_LINES_SQL,
    "access_line_running": ACCESS_LINE_RUNNING_SQL,
    "pv_running_publish": PV_RUNNING_PUBLISH_SQL,
    "hourly_pv_uv": HOURLY_PV_UV_SQL,
    "daily_path_pv_uv": DAILY_PATH_PV_UV_SQL,
    "status_by_path_daily": STATUS_BY_PATH_DAILY_SQL,
    "top_paths_daily": TOP_PATHS_DAILY_SQL,
    "top_client_ips_daily": TOP_CLIENT_IPS_DAILY_SQL,
    "status_class_windows": STATUS_CLASS_WINDOWS_SQL,
    "error_rate_spikes": ERROR_RATE_SPIKES_SQL,
    "bytes_latency_by_path": BYTES_LATENCY_BY_PATH_SQL,
    "latency_quantiles_exact": LATENCY_QUANTILES_EXACT_SQL,
    "referrer_host_counts": REFERRER_HOST_COUNTS_SQL,
    "request_rate_bursts": REQUEST_RATE_BURSTS_SQL,
    "agent_family_daily": AGENT_FAMILY_DAILY_SQL,
    "ip_first_last_seen": IP_FIRST_LAST_SEEN_SQL,
    "running_uv_stream": RUNNING_UV_STREAM_SQL,
    "access_hourly_rollup_upsert": ACCESS_HOURLY_ROLLUP_SQL,
    "access_partitioned_store": ACCESS_PARTITIONED_STORE_SQL,
    "visitor_sessions": VISITOR_SESSIONS_SQL,
    "path_transitions": PATH_TRANSITIONS_SQL,
    "watermarked_minute_counts": WATERMARKED_MINUTE_COUNTS_SQL,
    "app_log_parse": APP_LOG_PARSE_SQL,
    "app_log_level_filter": APP_LOG_LEVEL_FILTER_SQL,
    "log_monitor": LOG_MONITOR_SQL,
    "log_level_running": LOG_LEVEL_RUNNING_SQL,
    "log_level_sliding": LOG_LEVEL_SLIDING_SQL,
    "log_level_method_hourly": LOG_LEVEL_METHOD_HOURLY_SQL,
    "log_arrival_lag": LOG_ARRIVAL_LAG_SQL,
    "log_error_bursts": LOG_ERROR_BURSTS_SQL,
    "batch_word_count": BATCH_WORD_COUNT_SQL,
    "saved_batch_word_count": SAVED_BATCH_WORD_COUNT_SQL,
    "running_word_count": RUNNING_WORD_COUNT_SQL,
    "sliding_word_count": SLIDING_WORD_COUNT_SQL,
    "top_words_sliding": TOP_WORDS_SLIDING_SQL,
    "word_file_frequency": WORD_FILE_FREQUENCY_SQL,
    "topic_word_count": TOPIC_WORD_COUNT_SQL,
    "comment_duplicates": COMMENT_DUPLICATES_SQL,
    "comment_user_daily": COMMENT_USER_DAILY_SQL,
    "dictionary_words": DICTIONARY_WORDS_SQL,
    "visit_pv_uv": VISIT_PV_UV_SQL,
    "visit_uv_with_anonymous": VISIT_UV_WITH_ANONYMOUS_SQL,
    "visit_collection_copy": VISIT_COLLECTION_COPY_SQL,
    "visit_daily_active": VISIT_DAILY_ACTIVE_SQL,
    "visit_grid_counts": VISIT_GRID_COUNTS_SQL,
    "visit_page_paths": VISIT_PAGE_PATHS_SQL,
    "tagged_split": TAGGED_SPLIT_SQL,
    "tagged_stitch": TAGGED_STITCH_SQL,
    "tagged_latest_profile": TAGGED_LATEST_PROFILE_SQL,
    "tagged_publish": TAGGED_PUBLISH_SQL,
    "profile_rejects": PROFILE_REJECTS_SQL,
    "profile_merge_by_id": PROFILE_MERGE_BY_ID_SQL,
    "delimited_to_json": DELIMITED_TO_JSON_SQL,
}
