"""Strings that behave like words in unspaced Chinese text, from their use alone.

A word's characters keep together, and its neighbours vary. Both follow from one table of how often every string of
up to four characters occurs, so the text is read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logloom.session import stored

#: A stretch of CJK ideographs (U+4E00 to U+9FFF).
RUN_PATTERN = "[一-鿿]+"
LONGEST_WORD = 3


def string_counts(messages: DataFrame, longest: int) -> DataFrame:
    """``word, n`` for every string of 1 to ``longest`` characters inside a run of ideographs, overlaps included."""
    runs = messages.select(F.explode(F.regexp_extract_all("body", F.lit(f"({RUN_PATTERN})"), 1)).alias("run"))
    letters = runs.select(F.split("run", "").alias("c"))

    def strings_at(first, place):
        found = [first]
        for k in range(1, longest):  # null, and left out, beyond the end of the run
            found.append(F.concat(found[-1], F.get(F.col("c"), place + k)))
        return F.array(*found)

    strings = letters.select(F.explode(F.flatten(F.transform("c", strings_at))).alias("word")).where("word is not null")
    return strings.groupBy("word").agg(F.count("*").alias("n"))


def discover_words(messages: DataFrame, min_count: int = 20, min_cohesion: float = 20.0, min_freedom: int = 5) -> DataFrame:
    """Strings of 2 or 3 ideographs that occur often, keep together and stand in varying company.

    ``cohesion`` compares a string's count with what its two parts would give by chance, at the weakest cut.
    ``freedom`` is the number of different characters before or after it, whichever is smaller.
    """
    counts = stored(string_counts(messages, LONGEST_WORD + 1), "string-counts")
    size = F.char_length("word")
    total = counts.where(size == 1).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    frequent = counts.where(size.between(2, LONGEST_WORD) & (F.col("n") >= min_count))
    cuts = frequent.select("word", "n", F.explode(F.sequence(F.lit(1), size - 1)).alias("cut"))
    parts = cuts.select("word", "n", F.expr("left(word, cut)").alias("a"), F.expr("substring(word, cut + 1)").alias("b"))
    for part in ("a", "b"):
        parts = parts.join(counts.select(F.col("word").alias(part), F.col("n").alias(f"n_{part}")), part)
    by_chance = F.col("n").cast("double") * float(total) / (F.col("n_a").cast("double") * F.col("n_b"))
    cohesive = parts.groupBy("word", "n").agg(F.min(by_chance).alias("cohesion")).where(F.col("cohesion") >= min_cohesion)

    longer = counts.where(size > 2)
    inner = F.array(F.struct(F.expr("substring(word, 2)").alias("word"), F.lit("before").alias("side")),
                    F.struct(F.expr("left(word, char_length(word) - 1)").alias("word"), F.lit("after").alias("side")))
    beside = longer.select(F.explode(inner).alias("s")).select("s.*").groupBy("word").agg(
        F.least(F.count_if(F.col("side") == "before"), F.count_if(F.col("side") == "after")).alias("freedom"))
    return cohesive.join(beside.where(F.col("freedom") >= min_freedom), "word").select("word", F.col("n").alias("occurrences"), "cohesion", "freedom")
