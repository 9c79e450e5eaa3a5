"""Reference SQL for the survey reports, written for DuckDB.

Each constant states in plain SQL what one report returns, over the survey
tables registered as views under their own names.  The test suite runs them
with DuckDB and compares their rows with the Spark jobs' rows.  Activity
columns are found by name pattern and unpivoted, and categories come from
the ``category_rules`` table, so the SQL carries no column list of its own.

``round1`` reproduces Spark's rounding of a double: the shortest decimal
form of the value rounded half up.  Rounded means use ``mean_hours``, the
exact mean over integer minutes, so a true .x5 tie rounds up whatever order
a parallel sum would add floating-point values in.
"""

from __future__ import annotations


def round1(x: str) -> str:
    return f"CAST(round(CAST(CAST({x} AS VARCHAR) AS DECIMAL(38, 15)), 1) AS DOUBLE)"


def mean_hours(m: str) -> str:
    """Exact mean of an hours column holding whole minutes / 60 (summed as integers)."""
    return f"(CAST(sum(CAST(round({m} * 60) AS BIGINT)) AS DOUBLE) / count({m}) / 60)"


# Rows numbered, activity minutes unpivoted, each activity assigned to the
# lowest rule_order whose prefix starts its name, minutes summed per row and
# category (null when any is null), labels attached.
SUMMARY_CTES = """
WITH base AS (
  SELECT row_number() OVER () AS rid, * FROM diary_summary
),
acts AS (
  SELECT * FROM (SELECT rid, COLUMNS('^t[0-9]{6}$') FROM base) UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS('^t[0-9]{6}$')))
),
assigned AS (
  SELECT a.activity, arg_min(r.category, r.rule_order) AS category
  FROM (SELECT DISTINCT activity FROM acts) a
  JOIN category_rules r ON starts_with(a.activity, r.prefix)
  GROUP BY a.activity
),
cat_minutes AS (
  SELECT x.rid, g.category,
         CASE WHEN count(x.minutes) = count(*) THEN sum(x.minutes) END AS minutes
  FROM acts x JOIN assigned g USING (activity)
  GROUP BY x.rid, g.category
),
per_row AS (
  SELECT rid,
    CAST(max(CASE WHEN category = 'primaryNeeds' THEN minutes END) AS DOUBLE) / 60 AS primaryNeeds,
    CAST(max(CASE WHEN category = 'work' THEN minutes END) AS DOUBLE) / 60 AS work,
    CAST(max(CASE WHEN category = 'other' THEN minutes END) AS DOUBLE) / 60 AS other
  FROM cat_minutes GROUP BY rid
),
summary AS (
  SELECT b.rid, b.tucaseid, b.tuyear, b.tudiaryday, b.tufnwgtp,
    CASE WHEN b.telfs >= 1 AND b.telfs < 3 THEN 'working' ELSE 'not working' END AS working,
    CASE WHEN b.tesex = 1 THEN 'male' ELSE 'female' END AS sex,
    CASE WHEN b.teage BETWEEN 15 AND 22 THEN 'young'
         WHEN b.teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
    p.primaryNeeds, p.work, p.other
  FROM base b JOIN per_row p USING (rid)
  WHERE b.telfs <= 4
)
"""

RESPONDENT_SUMMARY_SQL = SUMMARY_CTES + """
SELECT working, sex, age, primaryNeeds, work, other FROM summary
"""

COHORT_REPORT_SQL = SUMMARY_CTES + f"""
SELECT working, sex, age,
  {round1(mean_hours('primaryNeeds'))} AS primaryNeeds,
  {round1(mean_hours('work'))} AS work,
  {round1(mean_hours('other'))} AS other
FROM summary GROUP BY working, sex, age ORDER BY working, sex, age
"""


def _means_by(keys: str) -> str:
    return SUMMARY_CTES + f"""
SELECT {keys}{', ' if keys else ''}count(*) AS respondents,
  avg(primaryNeeds) AS primaryNeeds, avg(work) AS work, avg(other) AS other
FROM summary {'GROUP BY ' + keys if keys else ''}
"""


MEANS_OVERALL_SQL = _means_by("")
MEANS_BY_SEX_SQL = _means_by("sex")
MEANS_BY_AGE_SQL = _means_by("age")
MEANS_BY_WORKING_SQL = _means_by("working")
MEANS_BY_AGE_SEX_SQL = _means_by("age, sex")
MEANS_BY_AGE_WORKING_SQL = _means_by("age, working")

COHORT_MEANS_ROLLUP_SQL = SUMMARY_CTES + f"""
SELECT CAST(3 - (grouping(working) + grouping(sex) + grouping(age)) AS INTEGER) AS level,
  working, sex, age, count(*) AS respondents,
  {round1(mean_hours('primaryNeeds'))} AS primaryNeeds,
  {round1(mean_hours('work'))} AS work,
  {round1(mean_hours('other'))} AS other
FROM summary GROUP BY CUBE (working, sex, age)
"""

COHORT_SIZES_SQL = SUMMARY_CTES + """
SELECT working, sex, age, count(*) AS respondents, count(DISTINCT tucaseid) AS distinct_ids,
  count(primaryNeeds) AS primaryNeeds_n, count(work) AS work_n, count(other) AS other_n
FROM summary GROUP BY working, sex, age
"""

COHORT_MEANS_BY_YEAR_SQL = SUMMARY_CTES + f"""
SELECT CAST(tuyear AS INTEGER) AS tuyear, working, sex, age, count(*) AS respondents,
  {round1(mean_hours('primaryNeeds'))} AS primaryNeeds,
  {round1(mean_hours('work'))} AS work,
  {round1(mean_hours('other'))} AS other
FROM summary GROUP BY tuyear, working, sex, age
"""

MEANS_BY_DIARY_DAY_SQL = SUMMARY_CTES + f"""
SELECT CASE WHEN tudiaryday IN (1, 7) THEN 'weekend'
            WHEN tudiaryday BETWEEN 2 AND 6 THEN 'weekday' ELSE 'unknown' END AS day_type,
  working, sex, age, count(*) AS respondents,
  {round1(mean_hours('primaryNeeds'))} AS primaryNeeds,
  {round1(mean_hours('work'))} AS work,
  {round1(mean_hours('other'))} AS other
FROM summary GROUP BY ALL
"""


def _weighted(keys: str, where: str) -> str:
    def wm(m: str) -> str:
        return f"sum(tufnwgtp * {m}) / sum(CASE WHEN {m} IS NOT NULL THEN tufnwgtp END) AS {m}"

    return SUMMARY_CTES + f"""
SELECT {keys}, count(*) AS respondents, sum(tufnwgtp) AS population,
  {wm('primaryNeeds')}, {wm('work')}, {wm('other')}
FROM summary WHERE tufnwgtp > 0 {where} GROUP BY {keys}
"""


WEIGHTED_COHORT_MEANS_SQL = _weighted("working, sex, age", "")
WEIGHTED_MEANS_BY_YEAR_SQL = _weighted("CAST(tuyear AS INTEGER) AS tuyear", "AND tuyear IS NOT NULL").replace(
    "GROUP BY CAST(tuyear AS INTEGER) AS tuyear", "GROUP BY tuyear"
)

YEAR_OVER_YEAR_CHANGE_SQL = SUMMARY_CTES + """,
yearly AS (
  SELECT CAST(tuyear AS INTEGER) AS tuyear, working, sex, age,
    avg(primaryNeeds) AS pn, avg(work) AS wk, avg(other) AS ot
  FROM summary WHERE tuyear IS NOT NULL GROUP BY ALL
)
SELECT tuyear, working, sex, age,
  lag(tuyear) OVER w AS prev_year,
  pn - lag(pn) OVER w AS primaryNeeds_change,
  wk - lag(wk) OVER w AS work_change,
  ot - lag(ot) OVER w AS other_change
FROM yearly
WINDOW w AS (PARTITION BY working, sex, age ORDER BY tuyear)
"""

SEX_GAP_BY_COHORT_SQL = SUMMARY_CTES + """
SELECT working, age,
  avg(CASE WHEN sex = 'male' THEN primaryNeeds END) - avg(CASE WHEN sex = 'female' THEN primaryNeeds END) AS primaryNeeds_gap,
  avg(CASE WHEN sex = 'male' THEN work END) - avg(CASE WHEN sex = 'female' THEN work END) AS work_gap,
  avg(CASE WHEN sex = 'male' THEN other END) - avg(CASE WHEN sex = 'female' THEN other END) AS other_gap
FROM summary GROUP BY working, age
HAVING count(CASE WHEN sex = 'male' THEN 1 END) > 0 AND count(CASE WHEN sex = 'female' THEN 1 END) > 0
"""

_TOTAL = "primaryNeeds + work + other"

DAILY_TOTAL_AUDIT_SQL = SUMMARY_CTES + f"""
SELECT working, sex, age, primaryNeeds, work, other, {_TOTAL} AS sumTimeUsagePerRow
FROM summary WHERE {_TOTAL} <= 0 OR {_TOTAL} >= 24.1
"""

AUDIT_COUNTS_SQL = SUMMARY_CTES + f"""
SELECT count(*) AS summary_rows,
  (SELECT count(*) FROM (SELECT DISTINCT working, sex, age FROM summary)) AS cohort_rows,
  count(CASE WHEN {_TOTAL} <= 0 THEN 1 END) AS low_violations,
  count(CASE WHEN {_TOTAL} >= 24.1 THEN 1 END) AS high_violations,
  count(CASE WHEN {_TOTAL} IS NULL THEN 1 END) AS null_total_rows
FROM summary
"""

AUDIT_BY_COHORT_SQL = SUMMARY_CTES + f"""
SELECT working, sex, age, count(*) AS respondents,
  count(CASE WHEN {_TOTAL} <= 0 THEN 1 END) AS low,
  count(CASE WHEN {_TOTAL} >= 24.1 THEN 1 END) AS high,
  count(CASE WHEN {_TOTAL} IS NULL THEN 1 END) AS null_total,
  CAST(count(CASE WHEN {_TOTAL} <= 0 OR {_TOTAL} >= 24.1 THEN 1 END) AS DOUBLE) / count(*) AS violation_share
FROM summary GROUP BY working, sex, age
"""

COLUMN_CATEGORIES_SQL = """
WITH hits AS (
  SELECT c.position, c.column_name, r.rule_order, r.category, r.prefix
  FROM column_catalog c JOIN category_rules r ON starts_with(c.column_name, r.prefix)
),
best AS (
  SELECT position, arg_min(category, (rule_order, -length(prefix))) AS category,
         arg_min(prefix, (rule_order, -length(prefix))) AS matched_prefix
  FROM hits GROUP BY position
)
SELECT CAST(c.position AS INTEGER) AS position, c.column_name, b.category, b.matched_prefix
FROM column_catalog c LEFT JOIN best b USING (position)
"""

CATEGORY_COLUMN_COUNTS_SQL = """
WITH hits AS (
  SELECT c.position, r.rule_order, r.category
  FROM column_catalog c JOIN category_rules r ON starts_with(c.column_name, r.prefix)
),
best AS (SELECT position, arg_min(category, rule_order) AS category FROM hits GROUP BY position),
assigned AS (
  SELECT coalesce(b.category, 'unmatched') AS category
  FROM column_catalog c LEFT JOIN best b USING (position)
),
cats AS (SELECT DISTINCT category FROM category_rules UNION SELECT 'unmatched')
SELECT k.category, count(a.category) AS columns
FROM cats k LEFT JOIN assigned a USING (category) GROUP BY k.category
"""

RESPONDENT_CATEGORY_MINUTES_SQL = """
WITH base AS (SELECT row_number() OVER () AS rid, * FROM diary_summary),
acts AS (
  SELECT * FROM (SELECT rid, COLUMNS('^t[0-9]{6}$') FROM base) UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS('^t[0-9]{6}$')))
),
assigned AS (
  SELECT a.activity, coalesce(arg_min(r.category, r.rule_order), 'unmatched') AS category
  FROM (SELECT DISTINCT activity FROM acts) a
  LEFT JOIN category_rules r ON starts_with(a.activity, r.prefix)
  GROUP BY a.activity
),
cat AS (
  SELECT rid, category,
    CASE WHEN count(minutes) = count(*) THEN sum(minutes) END AS m
  FROM acts JOIN assigned USING (activity) GROUP BY rid, category
),
tot AS (
  SELECT rid, CASE WHEN count(minutes) = count(*) THEN sum(minutes) END AS m FROM acts GROUP BY rid
)
SELECT b.tucaseid,
  CAST(max(CASE WHEN c.category = 'primaryNeeds' THEN c.m END) AS BIGINT) AS primaryNeeds_min,
  CAST(max(CASE WHEN c.category = 'work' THEN c.m END) AS BIGINT) AS work_min,
  CAST(max(CASE WHEN c.category = 'other' THEN c.m END) AS BIGINT) AS other_min,
  CAST(coalesce(max(CASE WHEN c.category = 'unmatched' THEN c.m END),
       CASE WHEN count(CASE WHEN c.category = 'unmatched' THEN 1 END) = 0 THEN 0 END) AS BIGINT) AS unmatched_min,
  CAST(max(t.m) AS BIGINT) AS total_min
FROM base b JOIN cat c USING (rid) JOIN tot t USING (rid)
GROUP BY b.rid, b.tucaseid
"""

_ACTS_EMPLOYABLE = """
WITH base AS (
  SELECT row_number() OVER () AS rid,
    CASE WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END AS working,
    CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END AS sex,
    CASE WHEN teage BETWEEN 15 AND 22 THEN 'young'
         WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
    COLUMNS('^t[0-9]{6}$')
  FROM diary_summary WHERE telfs <= 4
),
acts AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS('^t[0-9]{6}$')))
),
assigned AS (
  SELECT a.activity, arg_min(r.category, r.rule_order) AS category
  FROM (SELECT DISTINCT activity FROM acts) a
  LEFT JOIN category_rules r ON starts_with(a.activity, r.prefix)
  GROUP BY a.activity
),
means AS (
  SELECT working, sex, age, activity, count(*) AS respondents,
    avg(minutes) AS mean_minutes,
    CASE WHEN count(minutes) > 0
         THEN CAST(count(CASE WHEN minutes > 0 THEN 1 END) AS DOUBLE) / count(minutes) END AS participation
  FROM acts GROUP BY working, sex, age, activity
)
"""

ACTIVITY_MEANS_BY_COHORT_SQL = _ACTS_EMPLOYABLE + """
SELECT m.working, m.sex, m.age, m.activity, a.category, m.respondents, m.mean_minutes, m.participation
FROM means m JOIN assigned a USING (activity)
"""

TOP_ACTIVITIES_BY_COHORT_SQL = _ACTS_EMPLOYABLE + """
SELECT working, sex, age, CAST(rank AS INTEGER) AS rank, activity, mean_minutes FROM (
  SELECT working, sex, age, activity, mean_minutes,
    row_number() OVER (PARTITION BY working, sex, age ORDER BY mean_minutes DESC, activity ASC) AS rank
  FROM means WHERE mean_minutes IS NOT NULL
) WHERE rank <= 5
"""

ACTIVITY_PARTICIPATION_SQL = """
WITH acts AS (
  SELECT * FROM (SELECT COLUMNS('^t[0-9]{6}$') FROM diary_summary) UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS('^t[0-9]{6}$')))
)
SELECT activity, count(minutes) AS reported,
  count(CASE WHEN minutes > 0 THEN 1 END) AS participants,
  CASE WHEN count(minutes) > 0
       THEN CAST(count(CASE WHEN minutes > 0 THEN 1 END) AS DOUBLE) / count(minutes) END AS participation,
  avg(minutes) AS mean_minutes,
  avg(CASE WHEN minutes > 0 THEN minutes END) AS mean_when_done,
  CAST(sum(minutes) AS BIGINT) AS total_minutes
FROM acts GROUP BY activity
"""

UNMATCHED_MINUTES_SQL = """
WITH base AS (SELECT row_number() OVER () AS rid, tuyear, COLUMNS('^t[0-9]{6}$') FROM diary_summary),
acts AS (
  SELECT * FROM base UNPIVOT INCLUDE NULLS (minutes FOR activity IN (COLUMNS('^t[0-9]{6}$')))
),
matched AS (
  SELECT DISTINCT a.activity FROM (SELECT DISTINCT activity FROM acts) a
  JOIN category_rules r ON starts_with(a.activity, r.prefix)
),
per_row AS (
  SELECT rid, any_value(tuyear) AS tuyear,
    bool_or(m.activity IS NULL AND minutes > 0) AS any_unmatched,
    sum(CASE WHEN m.activity IS NULL THEN minutes END) AS unmatched,
    sum(minutes) AS all_m
  FROM acts LEFT JOIN matched m USING (activity) GROUP BY rid
)
SELECT CAST(tuyear AS INTEGER) AS tuyear, count(*) AS rows,
  count(CASE WHEN any_unmatched THEN 1 END) AS rows_with_unmatched,
  CAST(coalesce(sum(unmatched), 0) AS BIGINT) AS unmatched_minutes,
  CAST(coalesce(sum(all_m), 0) AS BIGINT) AS all_minutes,
  CASE WHEN coalesce(sum(all_m), 0) <> 0
       THEN CAST(coalesce(sum(unmatched), 0) AS DOUBLE) / sum(all_m) END AS unmatched_share
FROM per_row GROUP BY tuyear
"""

LABEL_CODE_FREQUENCIES_SQL = """
SELECT 'teage' AS field, CAST(teage AS INTEGER) AS code, count(*) AS rows,
  CASE WHEN teage BETWEEN 15 AND 22 THEN 'young' WHEN teage BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS label
FROM diary_summary GROUP BY teage
UNION ALL
SELECT 'telfs', CAST(telfs AS INTEGER), count(*),
  CASE WHEN telfs IS NULL OR telfs > 4 THEN 'excluded'
       WHEN telfs >= 1 AND telfs < 3 THEN 'working' ELSE 'not working' END
FROM diary_summary GROUP BY telfs
UNION ALL
SELECT 'tesex', CAST(tesex AS INTEGER), count(*),
  CASE WHEN tesex = 1 THEN 'male' ELSE 'female' END
FROM diary_summary GROUP BY tesex
"""

DUPLICATE_RESPONDENTS_SQL = """
SELECT tucaseid, count(*) AS copies, count(DISTINCT d) AS versions, count(DISTINCT d) > 1 AS conflicting
FROM diary_summary d GROUP BY tucaseid HAVING count(*) > 1
"""

COLUMN_PROFILE_SQL = """
WITH cols AS (
  SELECT CAST(position AS INTEGER) AS position, column_name FROM column_catalog
),
long AS (
  SELECT * FROM (SELECT COLUMNS(*)::DOUBLE FROM diary_summary) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))
)
SELECT c.position, l.column_name,
  count(*) - count(v) AS nulls,
  count(CASE WHEN v = 0 THEN 1 END) AS zeros,
  count(CASE WHEN v < 0 THEN 1 END) AS negatives,
  min(v) AS min_value, max(v) AS max_value, sum(v) AS sum_value,
  count(DISTINCT v) AS distinct_values
FROM long l JOIN cols c USING (column_name)
GROUP BY c.position, l.column_name
"""
