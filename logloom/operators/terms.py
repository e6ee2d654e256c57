"""Messages and watch-list terms: segmentation, matching, per-batch and daily counts.

Segmentation needs a dictionary walk that Spark's built-in expressions cannot do
efficiently (a regex alternation of thousands of words is tried branch by branch at
every character), so it runs as an Arrow-batched ``mapInPandas`` over the messages,
partitioned and shuffled by Spark, with the lexicon shipped once per executor as a
broadcast variable.  The lexicon and the watch list are fixed-size lookup tables;
both are size-checked before being broadcast.  Everything after segmentation is
built-in joins and aggregates.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logloom.functions.times import floor_ts, month_key, utc_day
from logloom.operators.partitioning import spread

# Largest lookup table (lexicon or watch list) shipped whole to every executor.
MAX_BROADCAST_WORDS = 2_000_000

_WHITESPACE = re.compile(r"[ \t\n\r\f\v]+")


def distinct_messages(comments: DataFrame) -> DataFrame:
    """One row per msg_id (rows sharing an id are redelivered copies)."""
    return comments.dropDuplicates(["msg_id"])


def non_empty(messages: DataFrame) -> DataFrame:
    return messages.where(F.col("body").isNotNull() & (F.length("body") > 0))


def checked_words(words: DataFrame, what: str, limit: int = MAX_BROADCAST_WORDS) -> DataFrame:
    """``words`` after proving it is small enough to broadcast."""
    n = words.count()
    if n > limit:
        raise ValueError(f"{what} has {n} words, more than the broadcast limit {limit}")
    return words


def lexicon_words(lexicon: DataFrame) -> list[str]:
    """Distinct lexicon words, collected after a size check (the lexicon is a fixed-size table)."""
    words = checked_words(lexicon.select("word").where(F.col("word").isNotNull()).distinct(), "lexicon")
    return [r[0] for r in words.collect()]


def share_lexicon(spark: SparkSession, lexicon: DataFrame) -> Broadcast:
    """The lexicon's words on every executor, for several calls of ``segment_messages``."""
    return spark.sparkContext.broadcast(set(lexicon_words(lexicon)))


def word_lengths(words: Iterable[str]) -> dict[str, list[int]]:
    """By first character, the lengths of the words that begin with it, longest first."""
    lengths: dict[str, set[int]] = {}
    for word in words:
        if word:
            lengths.setdefault(word[0], set()).add(len(word))
    return {first: sorted(sizes, reverse=True) for first, sizes in lengths.items()}


def segment_piece(piece: str, lexicon: set[str], lengths: dict[str, list[int]]) -> list[str]:
    """Longest-match segmentation of one whitespace-free piece; ``lengths`` is ``word_lengths(lexicon)``.

    At each position the longest lexicon word starting there is taken; where none starts,
    the characters up to the next position where one starts (or the end) form one term.
    """
    out: list[str] = []
    i = unknown = 0  # the characters unknown:i belong to no word
    while i < len(piece):
        for size in lengths.get(piece[i], ()):
            if piece[i:i + size] in lexicon and i + size <= len(piece):
                if unknown < i:
                    out.append(piece[unknown:i])
                out.append(piece[i:i + size])
                i = unknown = i + size
                break
        else:
            i += 1
    if unknown < i:
        out.append(piece[unknown:])
    return out


def segment_text(text: str, lexicon: set[str], lengths: dict[str, list[int]]) -> list[str]:
    """Terms of a text in order: whitespace cuts pieces, pieces are segmented by the lexicon."""
    terms: list[str] = []
    for piece in _WHITESPACE.split(text):
        if piece:
            terms.extend(segment_piece(piece, lexicon, lengths))
    return terms


def segment_messages(spark: SparkSession, messages: DataFrame, lexicon: DataFrame | Broadcast,
                     id_col: str = "msg_id", text_col: str = "body", keep: list[str] | None = None) -> DataFrame:
    """Adds ``terms array<string>`` to each message (null/empty text gives an empty array)."""
    keep = keep or []
    shared = lexicon if isinstance(lexicon, Broadcast) else share_lexicon(spark, lexicon)
    lengths = word_lengths(shared.value)
    in_cols = [id_col, text_col] + [c for c in keep if c not in (id_col, text_col)]
    src = spread(messages.select(*in_cols))
    schema = T.StructType(
        [f for f in src.schema.fields if f.name != text_col] + [T.StructField("terms", T.ArrayType(T.StringType()))]
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lex = shared.value
        for pdf in batches:
            pdf = pdf.copy()
            pdf["terms"] = [segment_text(t, lex, lengths) if isinstance(t, str) else [] for t in pdf[text_col]]
            yield pdf.drop(columns=[text_col])

    return src.mapInPandas(run, schema)


def term_rows(segmented: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """One row per message and term position: ``msg_id, pos, term``."""
    return segmented.select(id_col, F.posexplode("terms").alias("pos", "term")).select(
        id_col, F.col("pos").cast("int").alias("pos"), "term"
    )


def watch_words(watch_terms: DataFrame) -> DataFrame:
    """The static watch list: every non-null, non-empty word, whatever its validity, once."""
    w = F.col("word")
    return watch_terms.where(w.isNotNull() & (w != F.lit(""))).select("word").distinct()


def listed_words(watch_terms: DataFrame, as_of: Column) -> DataFrame:
    """Distinct non-null words listed at ``as_of`` (empty string included, text kept)."""
    listed = (F.col("valid_from") <= as_of) & (F.col("valid_to").isNull() | (F.col("valid_to") > as_of))
    return watch_terms.where(listed & F.col("word").isNotNull()).select("word").distinct()


def matched_words(segmented: DataFrame, words: DataFrame, keep: list[str]) -> DataFrame:
    """One row per message and distinct term found in ``words`` (exact equality).

    Spark broadcasts a short list and shuffles for a long one.
    """
    terms = segmented.select(*keep, F.explode(F.array_distinct("terms")).alias("word"))
    return terms.join(words, "word", "left_semi")


def batch_term_counts(matches: DataFrame, batch_seconds: int = 3) -> DataFrame:
    """Messages per tumbling batch of ``sent_ts`` that mention each word."""
    return (
        matches.groupBy(F.window("sent_ts", f"{batch_seconds} seconds").end.alias("batch_end"), "word")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def daily_term_counts(matches: DataFrame) -> DataFrame:
    return matches.groupBy(utc_day("sent_ts").alias("day"), "word").agg(F.count(F.lit(1)).alias("count"))


def monthly_daily_counts(daily: DataFrame) -> DataFrame:
    return daily.select(month_key("day").alias("month"), "day", "word", "count")


def snapshot_matches(segmented: DataFrame, watch_terms: DataFrame, refresh_seconds: int = 300) -> DataFrame:
    """Match each message against the list as of its send time cut to the refresh period.

    Each message meets exactly the list version it would have seen.
    """
    snap = floor_ts("sent_ts", refresh_seconds)
    terms = segmented.select("msg_id", "sent_ts", snap.alias("snapshot_ts"),
                             F.explode(F.array_distinct("terms")).alias("word"))
    wt = watch_terms.where(F.col("word").isNotNull()).select("word", "valid_from", "valid_to")
    listed = (F.col("valid_from") <= F.col("snapshot_ts")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > F.col("snapshot_ts"))
    )
    return (
        terms.join(wt, "word")
        .where(listed)
        .select("msg_id", "word", "snapshot_ts", "sent_ts")
        .dropDuplicates(["msg_id", "word"])
    )


def loaded_list_matches(segmented: DataFrame, watch_terms: DataFrame, started: Column, batch_seconds: int = 3,
                        refresh_seconds: int = 300) -> DataFrame:
    """Match each message against the list that a job running since ``started`` had loaded when its batch ended.

    Batches end every ``batch_seconds`` of ``arrived_ts``, also empty ones. The list is loaded at the end of the batch that
    holds ``started``, and again at the first batch end over ``refresh_seconds`` after the last load. Returns
    ``msg_id, word, loaded_ts``.
    """
    every = (refresh_seconds // batch_seconds + 1) * batch_seconds
    end = lambda ts: F.unix_seconds(floor_ts(ts, batch_seconds)) + batch_seconds
    first = end(started)
    loaded = F.timestamp_seconds(first + F.floor((end(F.col("arrived_ts")) - first) / every) * every)
    found = segmented.select("msg_id", loaded.alias("loaded_ts"), F.explode(F.array_distinct("terms")).alias("word"))
    listed = (F.col("valid_from") <= F.col("loaded_ts")) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.col("loaded_ts")))
    return found.join(watch_terms.select("word", "valid_from", "valid_to"), "word").where(listed).select("msg_id", "word", "loaded_ts").distinct()


def emerging_terms(segmented: DataFrame, watch_terms: DataFrame, first_day: Column, top: int = 20) -> DataFrame:
    """The terms of each day whose number of senders rose most against the week before and that weren't listed that day.

    ``segmented`` has ``user_key``, ``sent_ts`` and ``terms``. Terms of one character or without a letter don't count. Days in
    the first week after ``first_day`` have no full week before them and are left out.
    """
    used = segmented.select(utc_day("sent_ts").alias("day"), "user_key", F.explode(F.array_distinct("terms")).alias("term"))
    used = used.where((F.char_length("term") > 1) & F.col("term").rlike(r"\p{L}")).distinct()
    week = Window.partitionBy("term").orderBy(F.unix_date("day")).rangeBetween(-7, -1)  # one row for each day of a term
    users = used.groupBy("day", "term").agg(F.count("*").alias("users"))
    users = users.withColumn("prev_users", F.coalesce(F.sum("users").over(week), F.lit(0))).where(F.date_diff("day", first_day) >= 7)
    day_start = F.col("day").cast("timestamp")
    listed = (F.col("term") == F.col("word")) & (F.col("valid_from") < day_start + F.expr("interval 1 day")) & (
        F.col("valid_to").isNull() | (F.col("valid_to") > day_start))
    rise = 7 * (F.col("users") + 1) / (F.col("prev_users") + 7)
    fresh = users.join(watch_terms.select("word", "valid_from", "valid_to"), listed, "left_anti").withColumn("rise", rise)
    best = Window.partitionBy("day").orderBy(F.desc("rise"), F.desc("users"), "term")
    return fresh.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top).select("day", "rank", "term", "users", "prev_users", "rise")


def trending(daily: DataFrame, min_count: int = 20, ratio: float = 3.0) -> DataFrame:
    """Days where a word's count is at least ``min_count`` and ``ratio`` times the day before."""
    prev = daily.select(F.date_add("day", 1).alias("day"), "word", F.col("count").alias("prev_count"))
    joined = daily.join(prev, ["day", "word"], "left").withColumn("prev_count", F.coalesce("prev_count", F.lit(0)))
    return joined.where(
        (F.col("count") >= min_count) & (F.col("count") >= F.lit(ratio) * F.col("prev_count"))
    ).select("day", "word", "count", F.col("prev_count").cast("long").alias("prev_count"))


def cooccurrence(matches: DataFrame) -> DataFrame:
    """Messages holding both words of each unordered pair of matched words.

    The self-join is on ``msg_id`` with a strict order on the word, so each message only
    pairs its own matched words (a handful per message).
    """
    a = matches.select("msg_id", F.col("word").alias("word_a"))
    b = matches.select("msg_id", F.col("word").alias("word_b"))
    return (
        a.join(b, "msg_id")
        .where(F.col("word_a") < F.col("word_b"))
        .groupBy("word_a", "word_b")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def user_reach(matches: DataFrame) -> DataFrame:
    return matches.groupBy(utc_day("sent_ts").alias("day"), "word").agg(
        F.count_distinct("user_key").alias("users"), F.count(F.lit(1)).alias("messages")
    )


def duplicate_bodies(comments: DataFrame) -> DataFrame:
    """Message texts posted under two or more distinct ids.

    Redelivered copies share their id, so distinct ids are counted directly and no
    de-duplication shuffle of whole rows is needed.  A first aggregate over 64-bit hashes
    of the text finds candidate texts (only hashes travel); the candidates are then
    grouped by their exact text, so a hash collision cannot merge two texts.
    """
    b = F.col("body")
    rows = comments.where(b.isNotNull() & (b != F.lit(""))).select(
        "msg_id", "user_key", "body", "sent_ts", F.xxhash64("body").alias("_h"))
    repeated = rows.groupBy("_h").agg(F.count_distinct("msg_id").alias("_n")).where(F.col("_n") >= 2).select("_h")
    return (
        rows.join(repeated, "_h", "left_semi")
        .groupBy("body")
        .agg(
            F.count_distinct("msg_id").alias("messages"),
            F.count_distinct("user_key").alias("users"),
            F.min("sent_ts").alias("first_ts"),
        )
        .where(F.col("messages") >= 2)
    )


def user_daily(comments: DataFrame) -> DataFrame:
    """Messages, empty messages and characters per sender and UTC day.

    Each message is reduced to its id, sender, day, length and emptiness before copies
    are removed, so the de-duplication shuffle carries a few numbers, not the text.
    """
    b = F.col("body")
    narrow = comments.select(
        "msg_id", "user_key", utc_day("sent_ts").alias("day"),
        F.coalesce(F.char_length(b), F.lit(0)).cast("long").alias("chars"),
        (b.isNull() | (b == F.lit(""))).alias("empty"),
    ).dropDuplicates(["msg_id"])
    return narrow.groupBy("user_key", "day").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count(F.when(F.col("empty"), 1)).alias("empty_messages"),
        F.sum("chars").cast("long").alias("chars"),
    )


# ---------------------------------------------------------------------------
# External segmentation service
# ---------------------------------------------------------------------------

SERVICE_SCHEMA = T.StructType([
    T.StructField("msg_id", T.LongType()),
    T.StructField("terms", T.ArrayType(T.StringType())),
    T.StructField("attempts", T.IntegerType()),
    T.StructField("error", T.StringType()),
])


def parse_service_reply(reply: str) -> tuple[list[str] | None, str | None]:
    """Terms from a ``{ret, msg, terms}`` reply; terms are used only when ``ret`` is 0 and the
    three fields have the right types.  Returns ``(terms, error)``."""
    try:
        obj = json.loads(reply)
    except (TypeError, ValueError):
        return None, "bad_reply"
    if not isinstance(obj, dict):
        return None, "bad_reply"
    ret, msg, terms = obj.get("ret"), obj.get("msg"), obj.get("terms")
    if not (isinstance(ret, (int, float)) and not isinstance(ret, bool) and isinstance(msg, str) and isinstance(terms, str)):
        return None, "bad_reply"
    if ret != 0:
        return None, f"ret={ret}: {msg}"
    return [t for t in terms.split(" ") if t], None


def call_with_retry(call: Callable[[str], str], text: str, attempts: int = 3) -> tuple[list[str] | None, int, str | None]:
    """Call a service up to ``attempts`` times, retrying only on exceptions, without back-off."""
    last_error = None
    for attempt in range(1, attempts + 1):
        try:
            reply = call(text)
        except Exception as exc:  # the service is caller-supplied; any failure is retried
            last_error = f"{type(exc).__name__}: {exc}"
            continue
        terms, error = parse_service_reply(reply)
        return terms, attempt, error
    return None, attempts, last_error


def enrich_with_service(messages: DataFrame, make_service: Callable[[], Callable[[str], str]],
                        attempts: int = 3, form_encode: bool = False) -> DataFrame:
    """Enrich each message with terms from an external segmenter, per Arrow batch.

    ``make_service`` runs once per task on the executor and returns the call to use (so
    a client or connection is built where it is used).  A failed message yields no terms;
    ``attempts`` and ``error`` report what happened.  With ``form_encode`` the body is
    form-encoded as UTF-8 by Spark (``url_encode``) before it reaches the call.
    """
    body = F.url_encode("body") if form_encode else F.col("body")
    src = spread(messages.select("msg_id", body.alias("body")))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        call = make_service()
        for pdf in batches:
            rows = [call_with_retry(call, b, attempts) if isinstance(b, str) else ([], 0, None) for b in pdf["body"]]
            yield pd.DataFrame({
                "msg_id": pdf["msg_id"],
                "terms": [r[0] for r in rows],
                "attempts": [r[1] for r in rows],
                "error": [r[2] for r in rows],
            })

    return src.mapInPandas(run, SERVICE_SCHEMA)


def http_segmenter(url: str, timeout_s: float = 5.0) -> Callable[[], Callable[[str], str]]:
    """A segmentation service over HTTP: POST ``content=<form-encoded text>`` to ``url``.

    Use with ``enrich_with_service(..., form_encode=True)``.  A reply other than HTTP 200
    counts as no terms and isn't retried; the reply body is parsed by ``parse_service_reply``.
    """

    def make() -> Callable[[str], str]:
        from urllib.error import HTTPError
        from urllib.request import Request, urlopen

        def call(encoded: str) -> str:
            request = Request(url, data=f"content={encoded}".encode("ascii"),
                              headers={"Content-Type": "application/x-www-form-urlencoded"})
            try:
                with urlopen(request, timeout=timeout_s) as reply:
                    status, text = reply.status, reply.read().decode("utf-8")
            except HTTPError as error:
                status, text = error.code, ""
            return text if status == 200 else json.dumps({"ret": status, "msg": f"HTTP {status}", "terms": ""})

        return call

    return make


def lexicon_service(spark: SparkSession, lexicon: DataFrame) -> Callable[[], Callable[[str], str]]:
    """A segmentation service backed by the lexicon, answering in the ``{ret, msg, terms}`` form."""
    words = lexicon_words(lexicon)
    lengths = word_lengths(words)
    shared = spark.sparkContext.broadcast(set(words))

    def make() -> Callable[[str], str]:
        lex = shared.value

        def call(text: str) -> str:
            return json.dumps({"ret": 0, "msg": "ok", "terms": " ".join(segment_text(text, lex, lengths))})

        return call

    return make
