"""Assign survey columns to activity categories by ordered name-prefix rules.

Rules come from a small configuration table (rule_order, category, prefix).
A column belongs to the category of the lowest rule_order having a prefix
that starts its name, compared case-sensitively; within that rule the longest
matching prefix is reported.  Columns matching no rule are *unmatched*.

Two forms are provided:

* :class:`CategoryRules` classifies a list of column names on the driver.  It
  works on schema metadata (column names), never on data rows, and is what
  the summary operators use to build their column expressions.
* :func:`column_categories` runs the same classification as a Spark job over
  a column catalogue table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.spec import DEFAULT_CATEGORY_RULES, is_activity

# Upper bound on the rule table read to the driver or broadcast.  Rule
# tables are hand-written configuration; anything larger is a mistake.
MAX_RULES = 10_000

UNMATCHED = "unmatched"


@dataclass(frozen=True)
class Rule:
    order: int
    category: str
    prefix: str


@dataclass(frozen=True)
class Classification:
    """Result of classifying a list of column names."""

    categories: dict[str, list[str]]  # category -> columns, in input order
    unmatched: list[str]
    matched_prefix: dict[str, str]

    def require_columns(self) -> Classification:
        """Raise ``ValueError`` naming any category that matched no column."""
        empty = [c for c, cols in self.categories.items() if not cols]
        if empty:
            raise ValueError(f"category matches no column: {', '.join(empty)}")
        return self

    def counts(self) -> dict[str, int]:
        out = {c: len(cols) for c, cols in self.categories.items()}
        out[UNMATCHED] = len(self.unmatched)
        return out

    def category_of(self, name: str) -> str | None:
        for cat, cols in self.categories.items():
            if name in cols:
                return cat
        return None


class CategoryRules:
    """An ordered list of prefix rules."""

    def __init__(self, rules: Iterable[Rule]):
        uniq = sorted(set(rules), key=lambda r: (r.order, r.category, r.prefix))
        self.rules: tuple[Rule, ...] = tuple(uniq)
        orders: dict[str, int] = {}
        for r in self.rules:
            orders[r.category] = min(orders.get(r.category, r.order), r.order)
        # Categories in rule order: this is also the order of the measures.
        self.categories: tuple[str, ...] = tuple(sorted(orders, key=lambda c: (orders[c], c)))

    @classmethod
    def default(cls) -> CategoryRules:
        return cls(
            Rule(order, cat, p) for order, cat, prefixes in DEFAULT_CATEGORY_RULES for p in prefixes
        )

    @classmethod
    def from_table(cls, rules_df: DataFrame) -> CategoryRules:
        """Read a (rule_order, category, prefix) table, checking its size."""
        rows = rules_df.select("rule_order", "category", "prefix").limit(MAX_RULES + 1).collect()
        if len(rows) > MAX_RULES:
            raise ValueError(f"category rule table has more than {MAX_RULES} rows")
        return cls(
            Rule(int(r["rule_order"]), r["category"], r["prefix"])
            for r in rows
            if r["rule_order"] is not None and r["category"] is not None and r["prefix"] is not None
        )

    def match(self, name: str) -> Rule | None:
        """Winning rule for a name: lowest order, then longest prefix."""
        best: Rule | None = None
        for r in self.rules:
            if not name.startswith(r.prefix):
                continue
            if best is None or r.order < best.order:
                best = r
            elif r.order == best.order and len(r.prefix) > len(best.prefix):
                best = r
        return best

    def classify(self, names: Sequence[str], activities_only: bool = True) -> Classification:
        """Classify column names.

        With ``activities_only`` only names of the form 't' + six digits can
        join a category (descriptors are never summed); others are unmatched.
        """
        cats: dict[str, list[str]] = {c: [] for c in self.categories}
        unmatched: list[str] = []
        prefix: dict[str, str] = {}
        for n in names:
            rule = None if (activities_only and not is_activity(n)) else self.match(n)
            if rule is None:
                unmatched.append(n)
            else:
                cats[rule.category].append(n)
                prefix[n] = rule.prefix
        return Classification(cats, unmatched, prefix)


def _rules_side(rules_df: DataFrame) -> DataFrame:
    rules = rules_df.select("rule_order", "category", "prefix").dropDuplicates(["prefix"])
    # The rule table is configuration; broadcast it only after checking that.
    if rules.limit(MAX_RULES + 1).count() > MAX_RULES:
        return rules
    return F.broadcast(rules)


def column_categories(catalog_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Category and winning prefix of every catalogue column.

    Every prefix of a column name is generated and equi-joined with the rule
    prefixes, so the match is a hash join rather than a nested loop.
    Output: position, column_name, category, matched_prefix.
    """
    names = catalog_df.select("position", "column_name")
    prefixes = names.select(
        "position",
        "column_name",
        F.explode(
            F.expr("transform(sequence(1, length(column_name)), i -> substring(column_name, 1, i))")
        ).alias("prefix"),
    )
    hits = prefixes.join(_rules_side(rules_df), "prefix")
    best = hits.groupBy("position", "column_name").agg(
        F.min(
            F.struct(
                F.col("rule_order"),
                (-F.length("prefix")).alias("neg_len"),
                F.col("category"),
                F.col("prefix"),
            )
        ).alias("w")
    )
    return (
        names.join(best, ["position", "column_name"], "left")
        .select(
            F.col("position").cast("int").alias("position"),
            "column_name",
            F.col("w.category").alias("category"),
            F.col("w.prefix").alias("matched_prefix"),
        )
    )


def category_column_counts(catalog_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Number of catalogue columns per category, plus an 'unmatched' row.

    A category of the rules that matches no column still appears with 0.
    """
    assigned = column_categories(catalog_df, rules_df).select(
        F.coalesce("category", F.lit(UNMATCHED)).alias("category")
    )
    counts = assigned.groupBy("category").agg(F.count(F.lit(1)).alias("columns"))
    all_cats = (
        rules_df.select("category")
        .union(catalog_df.sparkSession.createDataFrame([(UNMATCHED,)], "category string"))
        .distinct()
    )
    return all_cats.join(counts, "category", "left").select(
        "category", F.coalesce("columns", F.lit(0)).cast("bigint").alias("columns")
    )
