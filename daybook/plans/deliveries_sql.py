"""Reference SQL for the delivery reports, written for DuckDB.

Run by the test suite over the tables registered as views under their own
names and compared with the Spark jobs' rows.
"""

from __future__ import annotations

DELIVERY_HEADER_CHECK_SQL = """
WITH cat AS (SELECT list(column_name ORDER BY position) AS expected FROM column_catalog),
heads AS (
  SELECT file_name,
    ends_with(line, chr(13)) AS crlf,
    CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS text
  FROM diary_lines WHERE line_no = 1
),
named AS (
  SELECT file_name, crlf, text,
    list_transform(string_split(text, ','), lambda x: lower(trim(x))) AS names
  FROM heads
),
counted AS (
  SELECT file_name, list_sort(list(name)) AS repeated FROM (
    SELECT file_name, name FROM (SELECT file_name, unnest(names) AS name FROM named)
    GROUP BY file_name, name HAVING count(*) > 1
  ) GROUP BY file_name
),
checked AS (
  SELECT n.file_name, n.crlf, n.text, n.names, c.expected,
    list_sort(list_filter(c.expected, lambda x: NOT list_contains(n.names, x))) AS missing,
    list_sort(list_distinct(list_filter(n.names, lambda x: NOT list_contains(c.expected, x)))) AS unexpected,
    coalesce(r.repeated, CAST([] AS VARCHAR[])) AS repeated
  FROM named n CROSS JOIN cat c LEFT JOIN counted r USING (file_name)
)
SELECT file_name,
  len(missing) = 0 AND len(unexpected) = 0 AND len(repeated) = 0 AS header_ok,
  len(missing) = 0 AND len(unexpected) = 0 AND len(repeated) = 0 AND names = expected AS catalogue_order,
  regexp_matches(text, '[A-Z]') AS upper_case,
  crlf, missing, unexpected, repeated
FROM checked
"""

_TEXT = "CASE WHEN ends_with(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"
_INT = "'[+-]?[0-9]+'"
_DEC = "'[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)'"

# Every data line judged: header by name (any order, each catalogue name
# once), then blank, field count, missing id and field values by type.
DELIVERY_LINE_VALIDATION_SQL = f"""
WITH cat AS (SELECT list_sort(list(column_name)) AS sorted_expected FROM column_catalog),
heads AS (
  SELECT file_name,
    list_transform(string_split({_TEXT}, ','), lambda x: lower(trim(x))) AS names
  FROM diary_lines WHERE line_no = 1
),
hd AS (SELECT h.file_name, h.names, list_sort(h.names) = c.sorted_expected AS ok FROM heads h CROSS JOIN cat c),
f AS (
  SELECT l.file_name, l.line_no, {_TEXT.replace('line', 'l.line')} AS text,
    string_split({_TEXT.replace('line', 'l.line')}, ',') AS fields, hd.names, hd.ok
  FROM diary_lines l LEFT JOIN hd USING (file_name) WHERE l.line_no > 1
),
j AS (
  SELECT *,
    CASE
      WHEN ok IS NULL OR NOT ok THEN 'bad_header'
      WHEN regexp_full_match(text, '[ \\t\\n\\r\\f]*') THEN 'blank_line'
      WHEN len(fields) <> len(names) THEN 'field_count'
      WHEN trim(fields[list_position(names, 'tucaseid')]) = '' THEN 'missing_id'
      WHEN len(list_filter(range(1, len(fields) + 1), lambda i:
        trim(fields[i]) <> '' AND CASE
          WHEN names[i] = 'tucaseid' THEN NOT (regexp_full_match(trim(fields[i]), {_INT})
                                               AND TRY_CAST(trim(fields[i]) AS BIGINT) IS NOT NULL)
          WHEN names[i] = 'tufnwgtp' THEN NOT regexp_full_match(trim(fields[i]), {_DEC})
          ELSE NOT (regexp_full_match(trim(fields[i]), {_INT})
                    AND TRY_CAST(trim(fields[i]) AS INTEGER) IS NOT NULL)
        END)) > 0 THEN 'bad_value'
    END AS reason
  FROM f
)
SELECT file_name, line_no,
  CASE WHEN reason IS NULL THEN CAST(trim(fields[list_position(names, 'tucaseid')]) AS BIGINT) END AS tucaseid,
  reason IS NULL AS is_valid, reason
FROM j
"""

LATE_ARRIVALS_SQL = f"""
WITH v AS ({DELIVERY_LINE_VALIDATION_SQL}),
valid AS (
  SELECT v.tucaseid, v.file_name,
    CAST(year(l.received_at AT TIME ZONE 'UTC') * 12 + month(l.received_at AT TIME ZONE 'UTC')
      - (CAST(substr(CAST(v.tucaseid AS VARCHAR), 1, 4) AS INTEGER) * 12
         + CAST(substr(CAST(v.tucaseid AS VARCHAR), 5, 2) AS INTEGER)) AS INTEGER) AS months_late
  FROM v JOIN diary_lines l USING (file_name, line_no)
  WHERE v.is_valid
)
SELECT months_late, count(*) AS lines, count(DISTINCT tucaseid) AS distinct_ids,
  count(DISTINCT file_name) AS files
FROM valid GROUP BY months_late
"""

INGEST_REPORT_SQL = f"""
WITH v AS ({DELIVERY_LINE_VALIDATION_SQL}),
files AS (
  SELECT file_name, min(received_at) AT TIME ZONE 'UTC' AS received_at FROM diary_lines GROUP BY file_name
)
SELECT f.file_name, f.received_at,
  count(v.line_no) AS data_lines,
  count(CASE WHEN v.is_valid THEN 1 END) AS valid_lines,
  count(CASE WHEN NOT v.is_valid THEN 1 END) AS quarantined_lines,
  count(DISTINCT CASE WHEN v.is_valid THEN v.tucaseid END) AS distinct_ids
FROM files f LEFT JOIN v USING (file_name)
GROUP BY f.file_name, f.received_at
"""
