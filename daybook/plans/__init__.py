"""Whole jobs: read the tables of a survey folder and run one report.

Each job takes a Spark session and the folder holding the survey tables
(``diary_summary``, ``diary_lines``, ``column_catalog``, ``category_rules``
as Parquet) and returns the result DataFrame without running an action on
the data, apart from reading the small category-rule table.
"""
