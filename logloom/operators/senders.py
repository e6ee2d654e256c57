"""Groups of senders who post the same texts, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.operators.components import components
from logloom.session import stored

MIN_CHARS = 10


def shared_posts(comments: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``user_key, body_key, hub`` for every text of some length that several senders posted; ``hub`` is the first of them.

    Texts that share a short hash are found first, so whole texts travel for candidates only. From there on each
    text goes by its SHA-256.
    """
    posts = comments.where(F.char_length("body") >= min_chars).select("user_key", "body", F.xxhash64("body").alias("h"))
    several = posts.groupBy("h").agg(F.min("user_key").alias("a"), F.max("user_key").alias("b")).where("a != b").select("h")
    posts = posts.join(several, "h", "left_semi").select("user_key", F.sha2("body", 256).alias("body_key")).distinct()
    posts = stored(posts, "shared-posts")
    hubs = posts.groupBy("body_key").agg(F.min("user_key").alias("hub"), F.max("user_key").alias("last")).where("hub != last")
    return posts.join(hubs.select("body_key", "hub"), "body_key")


def sender_groups(comments: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """One row per sender who shares a text with another: the group's first sender, its size, and the sender's shared texts.

    Every sender of a text is linked with its first one only, so a text of n senders gives n - 1 links.
    """
    posts = stored(shared_posts(comments, min_chars), "sender-links")
    roots = components(posts.where("user_key != hub").select(F.col("user_key").alias("a"), F.col("hub").alias("b")).distinct())
    texts = posts.groupBy("user_key").agg(F.count("*").alias("shared_texts"))
    grouped = texts.join(roots, F.col("user_key") == F.col("node"), "left").select(
        "user_key", F.coalesce("root", "user_key").alias("group_key"), "shared_texts")
    grouped = stored(grouped, "sender-groups")
    sizes = grouped.groupBy("group_key").agg(F.count("*").alias("group_size"))
    return grouped.join(sizes, "group_key").select("user_key", "group_key", "group_size", "shared_texts")
