"""Find secrets in texts, by patterns and by how random a string looks.

Patterns find assigned passwords and tokens, access keys and long hexadecimal
strings.  Other long runs of key characters are scored by two character Markov
models, one of random strings and one of ordinary identifiers: a run is a
secret if the log-likelihood ratio of its character pairs favours the first
clearly enough.  The models are trained from labelled samples, which
:func:`labelled_samples` can draw from a corpus, taking what the patterns find
as the random ones.

All of it is built-in DataFrame functions.  Whole texts are searched, null is
read as empty, and positions count code points from 0, the end exclusive.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.folds import sample_texts

# Kinds in order, with what is matched and, below, what a match must also satisfy.
ASSIGNED = (
    r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
PATTERNS = {"assign": ASSIGNED, "access": "AKIA[A-Z0-9]{12,}", "hex": "[0-9a-f]{32,}"}
KINDS = [*PATTERNS, "random"]
LEAST_ASSIGNED = 8

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
RUN = "[A-Za-z0-9+/_=-]"
LEAST_RUN = 20
SPAN = "struct<start: int, kind: int, end: int>"


def _spans(text: Column, pattern: str, kind: int, keep) -> Column:
    """Spans of the matches of ``pattern`` that ``keep`` accepts, leftmost and not overlapping."""
    gaps = F.split(text, pattern, -1)
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))

    def add(state: Column, pair: Column) -> Column:
        begin = state["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        span = F.struct(begin.alias("start"), F.lit(kind).alias("kind"), end.alias("end"))
        found = F.when(keep(pair["match"]), F.array_append(state["found"], span)).otherwise(state["found"])
        return F.struct(end.alias("at"), found.alias("found"))

    pairs = F.zip_with(
        F.slice(gaps, 1, F.size(matches)), matches, lambda g, m: F.struct(g.alias("gap"), m.alias("match"))
    )
    return F.when(text.rlike(pattern), F.aggregate(pairs, start, add, lambda s: s["found"])).otherwise(none)


def pattern_spans(text: Column) -> Column:
    """Spans found by the patterns, by start and then kind."""

    def long_enough(match: Column) -> Column:
        return F.length(F.regexp_extract(match, ASSIGNED, 2)) >= LEAST_ASSIGNED

    found = [
        _spans(text, pattern, k, long_enough if kind == "assign" else lambda m: F.lit(True))
        for k, (kind, pattern) in enumerate(PATTERNS.items())
    ]
    return F.array_sort(F.concat(*found))


def _character_pairs(value: Column) -> Column:
    """Numbers of a string's character pairs, in order; characters outside the alphabet count as one."""
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c))

    def pairs(known: Column) -> Column:
        last = F.size(known) - 1
        return F.zip_with(
            F.slice(known, 1, last), F.slice(known, 2, last), lambda first, second: first * (len(ALPHABET) + 1) + second
        )

    # As a lambda's variable the places are looked up once.
    return F.get(F.transform(F.array(places), pairs), 0)


def labelled_samples(docs: DataFrame, rows: int = 2000, max_chars: int = 20_000) -> DataFrame:
    """``value, is_random``: strings found by patterns, and long runs of texts without any.

    Each kind comes from about ``rows`` texts, drawn by a hash; of longer texts
    ``max_chars`` characters are taken.
    """
    text = F.col("text")
    any_pattern = "|".join(f"(?:{p})" for p in PATTERNS.values())
    holds = F.coalesce(text.rlike(any_pattern), F.lit(False))  # never null, so it isn't tested twice
    drawn = sample_texts(docs.select("text", holds.alias("holds")), "holds", rows, max_chars)
    spans = F.filter(pattern_spans(text), lambda s: s["end"] > s["start"])
    random = F.transform(
        spans, lambda s: F.regexp_extract(F.substring(text, s["start"] + 1, s["end"] - s["start"]), RUN + "{8,}$", 0)
    )
    ordinary = F.regexp_extract_all(text, F.lit(RUN + "{8,}"), F.lit(0))
    values = F.explode(F.when(F.col("holds"), random).otherwise(ordinary))
    return drawn.select(values.alias("value"), F.col("holds").alias("is_random")).where(F.length("value") > 1)


def train(samples: DataFrame) -> Column:
    """Log-likelihood ratio of every character pair, random over ordinary, as an array literal.

    ``samples``: ``value``, ``is_random``.  The result has a fixed size; pairs never
    seen in either kind of sample are neutral.
    """
    counts = (
        samples.where(F.length("value") > 1)
        .select("is_random", F.explode(_character_pairs(F.col("value"))).alias("pair"))
        .groupBy("is_random", "pair").count().collect()
    )
    side = len(ALPHABET) + 1
    seen = {True: [0.1] * side**2, False: [0.1] * side**2}
    for row in counts:
        seen[row["is_random"]][row["pair"]] += row["count"]
    if not all(any(row["is_random"] is kind for row in counts) for kind in seen):
        return F.array_repeat(F.lit(0.0), side**2)  # one kind alone says nothing
    ratios = []
    for first in range(side):
        random, ordinary = (seen[kind][first * side : (first + 1) * side] for kind in (True, False))
        ratios += [
            log(r / sum(random)) - log(o / sum(ordinary)) if r + o > 0.2 else 0.0
            for r, o in zip(random, ordinary)
        ]
    return F.split(F.lit(",".join(f"{r:.4f}" for r in ratios)), ",").cast("array<double>")


def likelihood_ratio(value: Column, ratios: Column) -> Column:
    """Summed log-likelihood ratio of a string's character pairs."""
    return F.aggregate(_character_pairs(value), F.lit(0.0), lambda total, pair: total + F.get(ratios, pair))


def secret_spans(text: Column, ratios: Column, least: float = 10.0) -> tuple[Column, Column]:
    """Spans by patterns, and those of other runs whose ratio is ``least`` or more."""
    text = F.coalesce(text, F.lit(""))
    patterns = pattern_spans(text)
    runs = _spans(
        text, f"{RUN}{{{LEAST_RUN},}}", KINDS.index("random"), lambda m: likelihood_ratio(m, ratios) >= least
    )
    return patterns, runs


def find_secrets(docs: DataFrame, ratios: Column) -> DataFrame:
    """Add ``pattern_spans`` and ``random_spans``; the latter overlap none of the former."""
    patterns, runs = secret_spans(F.col("text"), ratios)
    found = docs.withColumns({"pattern_spans": patterns, "random_spans": runs})
    apart = F.filter(
        "random_spans",
        lambda r: ~F.exists("pattern_spans", lambda p: (p["start"] < r["end"]) & (r["start"] < p["end"])),
    )
    return found.withColumn("random_spans", apart)


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end`` joined by commas."""
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ","
    )


def redact(text: Column, spans: Column, mask: str = "[SECRET]") -> Column:
    """The text with every span masked; spans that overlap are masked as one."""

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        fresh = F.struct(span["start"].alias("start"), span["end"].alias("end"))
        return F.when(
            (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end"] > span["start"]),
            F.array_append(F.slice(done, 1, F.size(done) - 1), joined),
        ).otherwise(F.array_append(done, fresh))

    merged = F.aggregate(
        F.array_sort(spans), F.array().cast("array<struct<start: int, end: int>>"), join
    )
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(
            F.reverse(merged), text,
            lambda t, s: F.overlay(t, F.lit(mask), s["start"] + 1, s["end"] - s["start"]),
        )
    )
