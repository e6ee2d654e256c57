"""Judge URLs by pattern rules that are indexed by their rarest literal token.

A rule names a host (it fits all subdomains too) and a path's start, or is a pattern of literal text,
``*`` (anything) and ``^`` (a separator or an end). Each rule is filed under the rarest of the
tokens that any URL fitting it must hold. A URL's own tokens then fetch the few rules that can fit,
and only those run a regular expression. Rules without such a token are tried on every URL.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TOKEN = re.compile(r"[a-z0-9]+")


@dataclass(frozen=True)
class Rule:
    """``text`` is ``host/path-start`` for a site rule, else a pattern. Site rules come before patterns, longer ones first."""

    verdict: str
    text: str
    site: bool = False

    def expression(self) -> str:
        """A regular expression over host and path, lower-cased host first."""
        if self.site:
            host, _, path = self.text.partition("/")
            return rf"\A(?:[^/]*\.)?{re.escape(host)}/{re.escape(path)}"
        parts = {"*": ".*", "^": r"(?:[^A-Za-z0-9]|\A|\Z)"}
        return "".join(parts.get(c) or re.escape(c) for c in self.text)

    def tokens(self) -> list[str]:
        """Whole tokens that every fitting URL holds: those with a separator of the pattern on both sides."""
        if self.site:
            host, _, path = self.text.partition("/")
            return _TOKEN.findall(host) + _TOKEN.findall(path.lower().rpartition("/")[0])
        text = self.text.lower()
        return [
            m.group() for m in _TOKEN.finditer(text)
            if m.start() and text[m.start() - 1] != "*" and m.end() < len(text) and text[m.end()] != "*"
            and text[m.start() - 1].isascii() and text[m.end()].isascii()
        ]


#: Hosts and paths of advertising, gambling and adult pages.
UNWANTED = tuple(
    Rule("block", f"^{word}^") for word in ("casino", "poker", "betting", "pills", "viagra", "adult", "porn", "xxx", "escort", "doubleclick", "adserver", "ads")
)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased; else empty."""
    host = F.regexp_extract(url, r"\A(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"\A(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def token_counts(addresses: DataFrame, wanted: Iterable[str]) -> dict[str, int]:
    """In how many rows of ``address`` each wanted token occurs; the result is no longer than the rules."""
    tokens = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("address"), F.lit("([a-z0-9]+)"), 1)))
    wanted = addresses.sparkSession.createDataFrame([(t,) for t in sorted(set(wanted))], "token string")
    found = addresses.select(tokens.alias("token")).join(F.broadcast(wanted), "token").groupBy("token").count()
    return {r["token"]: r["count"] for r in found.collect()}


def judge_urls(df: DataFrame, rules: Iterable[Rule], url: str = "url", otherwise: str = "allow") -> DataFrame:
    """``df`` with ``host``, ``path``, ``verdict``, and ``site_rule`` and ``pattern``: the rule that decided.

    The longest fitting site rule decides; without one, the longest fitting pattern; without either,
    ``otherwise``. Rules of equal length: ``allow`` wins. A null URL, or one without ``://``, has an empty
    host and path, which no rule fits. Columns of the new names are replaced; every row stays. Rules
    are given by the caller and go to each task.
    """
    # of the rules that fit, the first in this order decides
    ordered = sorted(rules, key=lambda r: (not r.site, -len(r.text), r.verdict, r.text))
    df = df.drop(*(c for c in ("host", "path", "verdict", "site_rule", "pattern") if c != url))
    df = df.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    address = F.concat("host", "path")
    counts = token_counts(df.select(address.alias("address")), {t for r in ordered for t in r.tokens()}) if ordered else {}
    index: dict[str | None, list[int]] = {}
    for number, rule in enumerate(ordered):
        index.setdefault(min(rule.tokens(), key=lambda t: (counts.get(t, 0), t), default=None), []).append(number)
    expressions = [rule.expression() for rule in ordered]

    @F.pandas_udf("int")
    def first_rule(addresses: pd.Series) -> pd.Series:
        compiled = {}

        def first(text: str) -> int:
            candidates = {n for token in {None, *_TOKEN.findall(text.lower())} for n in index.get(token, ())}
            for number in sorted(candidates) if text else ():
                if number not in compiled:
                    compiled[number] = re.compile(expressions[number], re.DOTALL if ordered[number].site else re.DOTALL | re.IGNORECASE)
                if compiled[number].search(text):
                    return number
            return -1

        return addresses.map(first).astype("int32")

    texts = lambda values: F.element_at(F.array(*[F.lit(v).cast("string") for v in values], F.lit(None).cast("string")), F.col("_rule_no") + 1)
    number = F.when(F.col("_rule_no") < 0, len(ordered)).otherwise(F.col("_rule_no"))
    return (
        df.withColumn("_rule_no", first_rule(address)).withColumn("_rule_no", number)
        .withColumns({
            "verdict": F.coalesce(texts([r.verdict for r in ordered]), F.lit(otherwise)),
            "site_rule": texts([r.text if r.site else None for r in ordered]),
            "pattern": texts([None if r.site else r.text for r in ordered]),
        })
        .drop("_rule_no")
    )


SITES = (Rule("block", "net/", True), Rule("allow", "example.net/en/", True), Rule("block", "example.com/de/", True), Rule("allow", "org/fr/", True))


def page_verdicts(spark, sf_dir: str) -> DataFrame:
    """Whether each page's URL is allowed: by site rules first, then by patterns of unwanted pages."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, SITES + UNWANTED).select("page_id", "host", "path", F.col("site_rule").alias("rule"), "verdict")
