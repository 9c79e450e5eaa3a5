"""Column classification by ordered prefix rules."""

from __future__ import annotations

import pytest

from daybook.operators.classify import (
    CategoryRules,
    Rule,
    category_column_counts,
    column_categories,
)
from daybook.plans.survey import CATALOG, RULES
from daybook.sources.tables import read_table
from tests.conftest import tables


def test_default_rules_match_shipped_table(spark):
    shipped = CategoryRules.from_table(read_table(spark, tables("sf0.01"), RULES))
    assert shipped.rules == CategoryRules.default().rules


def test_counts_and_precedence(spark):
    catalog = read_table(spark, tables("sf0.01"), CATALOG)
    names = [r.column_name for r in catalog.orderBy("position").collect()]
    c = CategoryRules.default().classify(names)
    assert c.counts() == {"primaryNeeds": 55, "work": 23, "other": 346, "unmatched": 31}
    # Order matters: t1801.. and t1805.. also match t18, t1811.. is not t11.
    assert c.category_of("t180101") == "primaryNeeds"
    assert c.category_of("t180501") == "work"
    assert c.category_of("t181101") == "other"
    assert c.category_of("t500101") is None
    assert c.matched_prefix["t180101"] == "t1801"


def test_spark_job_agrees_with_driver_classification(spark):
    d = tables("sf0.01")
    catalog = read_table(spark, d, CATALOG)
    rules = read_table(spark, d, RULES)
    rows = column_categories(catalog, rules).collect()
    driver = CategoryRules.from_table(rules).classify([r.column_name for r in rows], activities_only=False)
    for r in rows:
        assert r.category == driver.category_of(r.column_name)
        assert r.matched_prefix == driver.matched_prefix.get(r.column_name)
    counts = {r.category: r.columns for r in category_column_counts(catalog, rules).collect()}
    assert counts == {"primaryNeeds": 55, "work": 23, "other": 346, "unmatched": 31}


def test_longest_prefix_within_winning_rule():
    rules = CategoryRules([Rule(1, "a", "t01"), Rule(1, "a", "t0101"), Rule(2, "b", "t010101")])
    c = rules.classify(["t010101", "t010201", "t020101"])
    assert c.matched_prefix == {"t010101": "t0101", "t010201": "t01"}
    assert c.unmatched == ["t020101"]


def test_empty_category_is_rejected():
    rules = CategoryRules([Rule(1, "a", "t01"), Rule(2, "never", "t99")])
    with pytest.raises(ValueError, match="never"):
        rules.classify(["t010101"]).require_columns()


def test_descriptors_are_never_summed():
    rules = CategoryRules([Rule(1, "a", "t")])
    c = rules.classify(["tucaseid", "t010101"])
    assert c.categories["a"] == ["t010101"]
    assert "tucaseid" in c.unmatched
