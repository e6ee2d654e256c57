"""Personal data in texts: fixed patterns, and a semi-Markov conditional random field for what they miss.

The patterns find e-mail and IP addresses, card numbers and phone numbers in their strict forms. The
model scores whole spans: their shape, digit count, separators, check digits and what stands next to
them. Dynamic programming over the places where a span may begin and end picks the best set of spans
and their kinds together. It reads only runs of words that hold digits or ``@``, and no span is longer
than ``MOST_ATOMS`` pieces. It is fitted on spans that the patterns find in a sample, and on the same
spans written in looser forms.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logloom.llm.storage import free_name
from logloom.llm.text import column_blocks, text_bytes

KINDS = ("email", "ip", "card", "phone")
#: Documents with personal data that the model is fitted on, and the most bytes that one of them may have.
SAMPLE, SAMPLE_BYTES = 400, 20_000
MOST_ATOMS = 20

_EMAIL = re.compile(r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_EMAIL_HERE = re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Neighbouring words with a digit or ``@`` in each.
_REGION = re.compile(r"(?<!\S)(?=[^\s0-9@]*+[0-9@])\S++(?: (?=[^\s0-9@]*+[0-9@])\S++)*+")
_ATOM = re.compile(r"[0-9]+|[^\W\d_]+|.", re.DOTALL)
_MARK = np.isin(np.arange(256), np.frombuffer(b"0123456789@", dtype=np.uint8))


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Strict spans as (kind, start, end), by kind and start. Matches of a kind don't overlap; those that fail its check are dropped."""
    found = []
    at = 0
    while "@" in text:  # a match may begin where the last one ended, inside a run of name characters
        match = _EMAIL_HERE.match(text, at) if at else None
        match = match or _EMAIL.search(text, at)
        if not match:
            break
        found.append(("email", match.start(), match.end()))
        at = match.end()
    regions = [(m.start(), m.end()) for m in _REGION.finditer(text)]
    for a, b in regions:
        # octets are compared by length first: int() refuses very long digit runs
        found += [("ip", m.start(), m.end()) for m in _IP.finditer(text, a, b) if all(len(o := x.lstrip("0")) <= 3 and int(o or 0) <= 255 for x in m.groups())]
    for a, b in regions:
        for m in _CARD.finditer(text, a, b):
            if 16 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
                found.append(("card", m.start(), m.end()))
    if "+" in text:
        found += [("phone", m.start(), m.end()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m.group())) <= 15]
    return found


def span_features(text: str, a: int, b: int) -> list[str] | None:
    """What the model knows of a span; None if it can't be personal data."""
    span = text[a:b]
    digits = _digits(span)
    at, dots = span.count("@"), span.count(".")
    possible = at == 1 and "." in span.partition("@")[2] if at else len(digits) >= 7 or dots == 3 and len(digits) >= 4
    if not possible or span[0] in " .-)@" or span[-1] in " .-(@":
        return None
    shape = re.sub(r"[^\W\d_]+", "a", re.sub(r"[0-9]+", lambda m: str(min(len(m.group()), 20)) + ";", span))
    beside = (a > 0 and text[a - 1].isalnum(), b < len(text) and text[b].isalnum())
    marks = "".join(sorted(set(re.sub(r"\w", "", span))))
    found = ["any", f"shape {shape}" if len(shape) < 40 else "long", f"digits {min(len(digits), 20)}", f"marks {marks[:8]}", f"beside {beside}"]
    found.append(f"before {text[a - 1] if a and text[a - 1] in '+(.-@=_' else ''}")
    found.append(f"after {text[b] if b < len(text) and text[b] in '-@=_' else ''}")
    letters = any(c.isalpha() for c in span)
    found.append(f"letters {letters} {at}")
    if not letters and 13 <= len(digits) <= 19:
        found.append(f"check {luhn(digits)}")
    if not letters and dots == 3:
        found.append(f"octets {all(x.isdigit() and len(x) <= 3 and int(x) <= 255 for x in span.split('.'))}")
    return found


def segments(text: str, a: int, b: int) -> tuple[list[int], list[tuple[int, int, list[str]]]]:
    """Where spans may begin or end in a region, and the possible spans as (first cut, end cut, features)."""
    cuts = [a, *(m.end() for m in _ATOM.finditer(text, a, b))]
    found = []
    for i in range(len(cuts) - 1):
        for j in range(i + 1, min(i + MOST_ATOMS, len(cuts) - 1) + 1):
            if features := span_features(text, cuts[i], cuts[j]):
                found.append((i, j, features))
    return cuts, found


def _add(x: float, y: float) -> float:
    top, low = (x, y) if x > y else (y, x)
    return top + math.log1p(math.exp(low - top)) if low > -1e300 else top


def fit(examples: Iterable[tuple[str, list[tuple[str, int, int]]]], epochs: int = 8) -> dict[str, list[float]]:
    """Weights of each feature by kind, from (region, its spans). Stochastic ascent of the conditional log-likelihood."""
    weights: dict[str, list[float]] = defaultdict(lambda: [0.0] * len(KINDS))
    weights["any"] = [-2.0] * len(KINDS)
    prepared = []
    for text, spans in examples:
        cuts, own = segments(text, 0, len(text))
        if own and len(cuts) < 200:
            truth = {(a, b): KINDS.index(kind) for kind, a, b in spans}
            prepared.append((len(cuts), own, [truth.get((cuts[i], cuts[j]), -1) for i, j, _ in own]))
    for epoch in range(epochs):
        rate = 0.3 / (1 + epoch / 2)
        for n, own, truth in prepared:
            scores = [[sum(weights[f][k] for f in features) for k in range(len(KINDS))] for _, _, features in own]
            forward, backward = [0.0] + [-1e308] * (n - 1), [-1e308] * (n - 1) + [0.0]
            by_end, by_first = defaultdict(list), defaultdict(list)
            for s, (i, j, _) in enumerate(own):
                by_end[j].append(s)
                by_first[i].append(s)
            for j in range(1, n):
                forward[j] = forward[j - 1]
                for s in by_end[j]:
                    for score in scores[s]:
                        forward[j] = _add(forward[j], forward[own[s][0]] + score)
            for i in range(n - 2, -1, -1):
                backward[i] = backward[i + 1]
                for s in by_first[i]:
                    for score in scores[s]:
                        backward[i] = _add(backward[i], backward[own[s][1]] + score)
            for (i, j, features), kinds, kind in zip(own, scores, truth):
                for k, score in enumerate(kinds):
                    step = rate * ((k == kind) - math.exp(min(0.0, forward[i] + score + backward[j] - forward[-1])))
                    if abs(step) > 1e-4:
                        for f in features:
                            weights[f][k] += step
    return dict(weights)


def model_spans(text: str, a: int, b: int, weights: dict[str, list[float]]) -> list[tuple[str, int, int]]:
    """The best-scoring set of spans in a region, without overlaps."""
    cuts, own = segments(text, a, b)
    if not own:
        return []
    best, back = [0.0] * len(cuts), [None] * len(cuts)
    ends = defaultdict(list)
    none = [0.0] * len(KINDS)
    for i, j, features in own:
        sums = [sum(x) for x in zip(*(weights.get(f, none) for f in features))]
        score = max(sums)
        if score > 0:
            ends[j].append((i, score, KINDS[sums.index(score)]))
    for j in range(1, len(cuts)):
        best[j] = best[j - 1]
        for i, score, kind in ends[j]:
            if best[i] + score > best[j]:
                best[j], back[j] = best[i] + score, (i, kind)
    found, j = [], len(cuts) - 1
    while j > 0:
        if back[j]:
            i, kind = back[j]
            found.append((kind, cuts[i], cuts[j]))
            j = i
        else:
            j -= 1
    return found


def find_spans(text: str, weights: dict[str, list[float]]) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """Strict spans, and those with what the model adds outside them; both by kind and start."""
    strict = pattern_spans(text)
    taken = sorted((a, b) for _, a, b in strict)
    added, at = [], 0
    for m in _REGION.finditer(text):
        a, b = m.span()
        while at < len(taken) and taken[at][1] <= a:
            at += 1
        k = at
        while k < len(taken) and taken[k][0] < b:
            if taken[k][0] > a:
                added += model_spans(text, a, taken[k][0], weights)
            a, k = max(a, taken[k][1]), k + 1
        if a < b:
            added += model_spans(text, a, b, weights)
    return strict, sorted(strict + added, key=lambda s: (KINDS.index(s[0]), s[1], s[2])) if added else strict


def looser(region: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """A region that is one phone or card number, in forms that the patterns miss: no country code, or dots between groups."""
    if len(spans) != 1:
        return []
    kind, a, b = spans[0]
    head, span, tail = region[:a], region[a:b], region[b:]
    if kind == "phone" and (rest := re.sub(r"\A\+[0-9]+[ .-]*", "", span)) and len(_digits(rest)) >= 9:
        forms = [rest, re.sub(r"[()]", "", rest).replace(" ", "-")]
    elif kind == "card":
        digits = _digits(span)
        forms = [".".join(digits[i : i + 4] for i in range(0, len(digits), 4))]
    else:
        forms = []
    return [(head + form + tail, [(kind, a, a + len(form))]) for form in forms]


def train(docs: DataFrame, sample: int = SAMPLE) -> dict[str, list[float]]:
    """Fit on the regions of at most ``sample`` documents with digits or ``@``, chosen by hash. An empty model without any."""
    usable = docs.select(F.xxhash64("doc_id", "text").alias("key"), "text").where(F.col("text").rlike(r"[0-9]{3}|@") & (F.octet_length("text") <= SAMPLE_BYTES))
    # keys first: only the texts of the whole sample come to the driver, not as many from every task
    keys = [r["key"] for r in usable.select("key").distinct().orderBy("key").limit(sample).collect()]
    rows = usable.where(F.col("key").isin(keys)).dropDuplicates(["key"]).orderBy("key").collect()
    examples = []
    for row in rows:
        spans = pattern_spans(row["text"])
        for m in _REGION.finditer(row["text"]):
            own = [(kind, a - m.start(), b - m.start()) for kind, a, b in spans if m.start() <= a and b <= m.end()]
            examples += [(m.group(), own), *looser(m.group(), own)]
    return fit(examples)


_SPANS = "array<struct<kind:string,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))


def _marked(column: pa.Array) -> Iterable[str | None]:
    """Texts that hold a digit or ``@``; None for the others."""
    for part in column_blocks(column):
        data, starts = text_bytes(part)
        sums = np.concatenate([[0], np.cumsum(_MARK[data])])
        for i, found in enumerate((sums[starts[1:]] > sums[starts[:-1]]).tolist()):
            yield part[i].as_py() if found else None


def find_personal_data(docs: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """``docs`` with ``base_spans`` (strict patterns) and ``spans`` (those and the model's).

    Spans are (kind, start, end) in code points, end exclusive, ordered by kind and start. Null and empty texts
    have none. Columns of the new names are replaced.
    """

    @F.arrow_udf(f"struct<base_spans:{_SPANS},spans:{_SPANS}>")
    def find(text: pa.Array) -> pa.Array:
        found = [find_spans(t, weights) if t else ([], []) for t in _marked(text)]
        as_rows = lambda k: pa.array([[dict(zip(("kind", "start", "end"), s)) for s in f[k]] for f in found], _SPAN_TYPE)
        return pa.StructArray.from_arrays([as_rows(0), as_rows(1)], names=["base_spans", "spans"])

    find = find.asNondeterministic()  # else a filter on the result runs it a second time
    docs = docs.drop("base_spans", "spans")
    found = free_name(docs, "found")
    return docs.withColumn(found, find("text")).select(*docs.columns, f"{found}.*")


def redact(docs: DataFrame, weights: dict[str, list[float]]) -> DataFrame:
    """``docs`` with every span of personal data in ``text`` replaced by its kind in brackets; overlapping spans by the first one's."""

    @F.arrow_udf("string")
    def masked(text: pa.Array) -> pa.Array:
        out = []
        for i, marked in enumerate(_marked(text)):
            spans = sorted(find_spans(marked, weights)[1], key=lambda s: (s[1], -s[2])) if marked else []
            parts, at = [], 0
            for kind, a, b in spans:
                if a >= at:
                    parts += [marked[at:a], f"[{kind.upper()}]"]
                at = max(at, b)
            out.append("".join([*parts, marked[at:]]) if spans else text[i].as_py())
        return pa.array(out, pa.string())

    return docs.withColumn("text", masked("text"))


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of every span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def personal_data(spark, sf_dir: str) -> DataFrame:
    """Where each document holds personal data."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    found = find_personal_data(docs, train(docs))
    count = lambda kind: F.size(F.filter("base_spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, KINDS), F.sha2(span_text(F.col("base_spans")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans")
    )
