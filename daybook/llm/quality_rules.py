"""Quality filters learnt as ordered decision lists.

Statistics of every whole text are compared with thresholds.  From labelled
texts, sequential covering learns rules for bad texts one at a time: a rule
grows by the condition that gains most on two thirds of the examples, is
pruned on the other third, and the texts it catches are set aside before the
next rule is learnt.  The list is applied as one ordered Spark conditional
expression, so it can be read, reviewed and stored.

Null and empty texts have zero in every statistic.  Without labelled texts of
both kinds no rule is learnt and every text passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\x0b\x0c\r"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

# What rules may test, from the counts of a text.
FEATURES = {
    "n_words": "CAST(n_words AS DOUBLE)",
    "word_length": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(n_words, 1)",
    "dup_lines_share": "n_dup_lines / greatest(n_words, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
}


def count_text(text: str | None) -> tuple[int, ...]:
    """The :data:`COUNTS` of one text; words end at ASCII white space."""
    if not text:
        return 0, 0, 0, 0, 0
    words = text.encode().split()
    if not words:
        return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0
    chars = len(text) - sum(map(text.count, SPACES))
    symbols = sum(map(text.count, SYMBOLS))
    duplicates = 0
    if "\n" in text:
        lines = [line for line in text.split("\n") if line.strip(SPACES)]
        duplicates = len(lines) - len({*lines})
    return len(words), chars, symbols, duplicates, repeated_words(words)


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a three-word window that the text has twice or more."""
    if len(words) < 4:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    # Numbering pairs first keeps any text's triples within 64 bits.
    _, pairs = np.unique(ids[:-1] * len(numbers) + ids[1:], return_inverse=True)
    _, place, found = np.unique(pairs[:-1] * len(numbers) + ids[2:], return_inverse=True, return_counts=True)
    repeated = found[place] > 1
    covered = np.zeros(len(words), bool)
    for k in range(3):
        covered[k : k + len(repeated)] |= repeated
    return int(covered.sum())


def text_counts(text: Column | str) -> Column:
    """The :data:`COUNTS` of a text column, as a struct of longs."""

    @arrow_udf(", ".join(f"{name} long" for name in COUNTS))
    def counts(texts: pa.Array) -> pa.Array:
        table = np.array([count_text(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(COUNTS))
        return pa.StructArray.from_arrays([pa.array(c) for c in table.T], names=COUNTS)

    return counts(text)


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, values: dict[str, np.ndarray]) -> np.ndarray:
        x = values[self.feature]
        return x > self.threshold if self.above else x <= self.threshold

    def sql(self) -> str:
        return f"{FEATURES[self.feature]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = list[Condition]


def _caught(rule: Rule, values: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(values)
    return among


def _grow(values: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray, most: int) -> Rule:
    """Add the condition of the highest information gain until only bad texts are caught."""
    rule: Rule = []
    while len(rule) < most and (among & ~bad).any():
        base = math.log2((among & bad).sum() / among.sum())
        best, choice = 0.0, None
        for feature, x in values.items():
            found = np.unique(x[among])
            between = (found[:-1] + found[1:]) / 2
            spread = np.unique(np.linspace(0, len(between) - 1, 64).astype(int)) if len(between) else []
            for threshold in between[spread].tolist():
                for above in (True, False):
                    held = among & ((x > threshold) if above else (x <= threshold))
                    hits = (held & bad).sum()
                    gain = hits * (math.log2(hits / held.sum()) - base) if hits else 0.0
                    if gain > best + 1e-9:
                        best, choice = gain, Condition(feature, above, threshold)
        if choice is None:
            break
        rule.append(choice)
        among = among & choice.holds(values)
    return rule


def learn_rules(
    values: dict[str, np.ndarray], bad: np.ndarray,
    precision: float = 0.9, least: int = 5, most_rules: int = 16, most_conditions: int = 4, seed: int = 7,
) -> list[Rule]:
    """Rules for bad texts, in order.

    Learning ends with the first rule that, on the examples kept for pruning,
    has a precision below ``precision`` or that catches fewer than ``least``.
    """
    left = np.ones(len(bad), bool)
    grows = np.random.default_rng(seed).random(len(bad)) < 2 / 3
    rules: list[Rule] = []
    while len(rules) < most_rules and (left & grows & bad).any():
        rule = _grow(values, bad, left & grows, most_conditions)

        def worth(r: Rule) -> float:
            held = _caught(r, values, left & ~grows)
            return ((held & bad).sum() - (held & ~bad).sum()) / max(held.sum(), 1)

        # Drop final conditions as long as that doesn't lower the worth.
        rule = max((rule[:k] for k in range(1, len(rule) + 1)), key=lambda r: (worth(r), -len(r)), default=[])
        caught = _caught(rule, values, left) if rule else np.zeros(len(bad), bool)
        pruned = caught & ~grows
        right = (pruned & bad).sum() / pruned.sum() if pruned.any() else 0.0
        if caught.sum() < least or right < precision:
            break
        rules.append(rule)
        left &= ~caught
    return rules


def fit(docs: DataFrame, labels: DataFrame, rows: int = 20_000) -> list[Rule]:
    """Learn from up to ``rows`` labelled texts, drawn by a hash of ``doc_id``.

    ``docs``: ``doc_id``, ``text``; ``labels``: ``doc_id``, ``quality`` (1 good, 0 bad).
    """
    order = F.xxhash64("doc_id"), F.col("doc_id")
    chosen = (
        labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", "quality")
        .distinct().orderBy(*order).limit(rows)
    )
    found = (
        docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
        .select("doc_id", "quality", text_counts("text").alias("counts"))
        .select("doc_id", F.col("quality").cast("double").alias("quality"), "counts.*")
        .selectExpr("doc_id", "quality", *(f"{sql} AS {name}" for name, sql in FEATURES.items()))
        .orderBy(*order, *FEATURES).limit(rows).toArrow()
    )
    values = {name: found[name].to_numpy() for name in FEATURES}
    return learn_rules(values, found["quality"].to_numpy() == 0)


def rule_number(rules: list[Rule]) -> Column:
    """Number (from 1) of the first rule that catches a row with :data:`COUNTS`, or 0."""
    number = None
    for k, rule in enumerate(rules, 1):
        caught = F.expr(" AND ".join(c.sql() for c in rule))
        number = F.when(caught, k) if number is None else number.when(caught, k)
    return F.lit(0) if number is None else number.otherwise(0)
