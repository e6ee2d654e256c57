"""Named jobs over text: feed lines (``news_lines``) and user messages (``comments``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.functions.times import utc_day
from logloom.operators import discovery, senders, sketches, terms, topics, words
from logloom.sources.tables import read_table


def _news(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "news_lines")


def _messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.distinct_messages(read_table(spark, data_dir, "comments"))


def _segmented(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    msgs = terms.non_empty(_messages(spark, data_dir))
    return terms.segment_messages(spark, msgs, read_table(spark, data_dir, "lexicon"), keep=keep)


def top_words_sliding(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Top three words per sliding window."""
    return words.top_words_sliding(_news(spark, data_dir), k)


def word_file_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, lines and occurrences per word."""
    return words.word_file_frequency(_news(spark, data_dir))


def word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every word over all lines."""
    return words.word_totals(_news(spark, data_dir))


def batch_word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts per 2-second arrival batch, computed in batch."""
    return words.batch_word_count(_news(spark, data_dir))


def sliding_word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sliding-window word counts, computed in batch."""
    return words.sliding_word_count(_news(spark, data_dir))


def approx_heavy_hitter_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent words with bounded memory and stated error."""
    toks = words.tokens(_news(spark, data_dir))
    return sketches.heavy_hitters(toks, "word", report_share=0.001, error_share=0.0001)


def topic_word_count_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of messages per 2-second batch, computed in batch."""
    msgs = _messages(spark, data_dir).where(F.col("body").isNotNull())
    return words.batch_word_count(msgs, ts_col="sent_ts", batch="2 seconds", text_col="body")


def comment_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of messages, CJK included, by longest lexicon match."""
    return terms.term_rows(_segmented(spark, data_dir, ["msg_id"]))


def comment_segment_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms from the segmentation service (here backed by the lexicon), with attempts and errors."""
    service = terms.lexicon_service(spark, read_table(spark, data_dir, "lexicon"))
    return terms.enrich_with_service(terms.non_empty(_messages(spark, data_dir)), service)


def _segmented_copies(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Segmented messages with redelivered copies still in (they are identical rows)."""
    msgs = terms.non_empty(read_table(spark, data_dir, "comments"))
    return terms.segment_messages(spark, msgs, read_table(spark, data_dir, "lexicon"), keep=keep)


def _static_matches(spark: SparkSession, data_dir: str, keep: list[str]) -> DataFrame:
    """Distinct (message, watch-list word) matches.

    Copies of a message match the same words, so they are removed after the match, on
    the small matched rows, instead of shuffling whole messages to de-duplicate them first.
    """
    seg = _segmented_copies(spark, data_dir, keep)
    matched = terms.matched_words(seg, terms.watch_words(read_table(spark, data_dir, "watch_terms")), keep)
    return matched.dropDuplicates(["msg_id", "word"])


def term_message_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 3-second batch mentioning each watch-list term."""
    return terms.batch_term_counts(_static_matches(spark, data_dir, ["msg_id", "sent_ts"]), 3)


def term_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per day mentioning each watch-list word."""
    return terms.daily_term_counts(_static_matches(spark, data_dir, ["msg_id", "sent_ts"]))


def term_trending(spark: SparkSession, data_dir: str, min_count: int = 20, ratio: float = 3.0) -> DataFrame:
    """Terms whose daily count jumps against the day before."""
    return terms.trending(term_daily_counts(spark, data_dir), min_count, ratio)


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages mentioning each pair of watch-list terms."""
    return terms.cooccurrence(_static_matches(spark, data_dir, ["msg_id"]))


def term_user_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct senders and messages per day and term."""
    return terms.user_reach(_static_matches(spark, data_dir, ["msg_id", "sent_ts", "user_key"]))


def dictionary_words(spark: SparkSession, data_dir: str, as_of: str = "2024-03-10 00:00:00") -> DataFrame:
    """Watch-list words listed at a given time."""
    return terms.listed_words(read_table(spark, data_dir, "watch_terms"), F.lit(as_of).cast("timestamp"))


def term_dictionary_refresh(spark: SparkSession, data_dir: str, refresh_seconds: int = 300) -> DataFrame:
    """Matches against the watch list of each message's five-minute slot."""
    seg = _segmented_copies(spark, data_dir, ["msg_id", "sent_ts"])  # matches are distinct per (msg_id, word)
    m = terms.snapshot_matches(seg, read_table(spark, data_dir, "watch_terms"), refresh_seconds)
    return m.select("msg_id", "word", "snapshot_ts")


def comment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message texts posted under several ids."""
    return terms.duplicate_bodies(read_table(spark, data_dir, "comments"))


def comment_user_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, empty messages and characters per sender and day."""
    return terms.user_daily(read_table(spark, data_dir, "comments"))


def comment_sender_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Senders who post the same texts, directly or through others."""
    return senders.sender_groups(read_table(spark, data_dir, "comments"))


def comment_word_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strings that are used like words, with whether the lexicon has them."""
    words = read_table(spark, data_dir, "lexicon").select("word", F.lit(True).alias("known")).distinct()
    found = discovery.discover_words(_messages(spark, data_dir))
    return found.join(words, "word", "left").select(
        "word", "occurrences", "cohesion", "freedom", F.coalesce("known", F.lit(False)).alias("in_lexicon"))


def comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of messages, with their messages per day."""
    return topics.daily_topics(_segmented(spark, data_dir, ["msg_id", "sent_ts"]))


def comment_emerging_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms that suddenly spread among senders and aren't on the watch list."""
    first_day = read_table(spark, data_dir, "comments").agg(F.min(utc_day("sent_ts"))).first()[0]
    seg = _segmented_copies(spark, data_dir, ["user_key", "sent_ts"])  # copies add no sender
    return terms.emerging_terms(seg, read_table(spark, data_dir, "watch_terms"), F.lit(first_day))
