"""Parse and validate delivered survey CSV files stored one row per text line.

A delivery table has (file_name, line_no, line, received_at); line 1 of each
file is its header.  Fields are bound to the survey layout by header *name*
(trimmed, case-insensitive), so files with reordered or upper-case headers
parse correctly.

Each file's header becomes a compact descriptor: whether it is a valid
layout, its field count, and the field index of every catalogue column.
Data lines are joined to their file's descriptor; descriptors are broadcast
when their number is within a checked bound (they are one small row per
file) and shuffle-joined otherwise, with adaptive execution splitting a
file that holds a large share of all lines.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.spec import ID_COLUMN, survey_schema

# Largest number of file descriptors that is broadcast; beyond it the join
# with the data lines is a shuffle join.
MAX_BROADCAST_FILES = 20_000
# Upper bound on the layout read from the column catalogue.
MAX_LAYOUT_COLUMNS = 100_000

# A character that occurs in no number.
NOT_NUMERIC = r"[^0-9+.,-]"
# Field of a parsed record that holds its text when a value has not the type of its column.
MISFIT = "_misfit"

# Reasons a data line is quarantined, in priority order.
BAD_HEADER = "bad_header"
BLANK_LINE = "blank_line"
FIELD_COUNT = "field_count"
MISSING_ID = "missing_id"
BAD_VALUE = "bad_value"


def layout_from_catalog(catalog_df: DataFrame) -> list[str]:
    """Column names of the survey layout in position order (size-checked)."""
    rows = (
        catalog_df.select("position", "column_name")
        .orderBy("position")
        .limit(MAX_LAYOUT_COLUMNS + 1)
        .collect()
    )
    if len(rows) > MAX_LAYOUT_COLUMNS:
        raise ValueError(f"column catalogue has more than {MAX_LAYOUT_COLUMNS} rows")
    return [r["column_name"] for r in rows]


def strip_cr(line: Column) -> Column:
    """Drop exactly one trailing carriage return."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def trimmed(text: Column) -> Column:
    """Text without white space, tabs included, at its ends."""
    return F.btrim(text, F.lit(" \t\x0b\x0c\r\n"))


def _names(text: Column) -> Column:
    return F.transform(F.split(text, ",", -1), lambda x: F.lower(trimmed(x)))


def _with_value(value: Column, result: Callable[[Column], Column]) -> Column:
    """``result`` of ``value``, which is computed once even if a function over an array's elements uses it."""
    return F.get(F.transform(F.array(value), result), F.lit(0))


def header_checks(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """One row per file with its header compared with the expected layout.

    Columns: file_name, received_at, crlf, upper_case, names (normalised),
    missing, unexpected, repeated, header_ok, catalogue_order.
    """
    expected = F.array(*[F.lit(n) for n in layout])
    heads = lines.where(F.col("line_no") == 1).select(
        "file_name",
        "received_at",
        F.col("line").endswith("\r").alias("crlf"),
        strip_cr(F.col("line")).alias("_text"),
    )
    raw = F.transform(F.split("_text", ",", -1), trimmed)
    names = _names(F.col("_text"))
    out = heads.select(
        "file_name",
        "received_at",
        "crlf",
        F.exists(raw, lambda x: x.rlike("[A-Z]")).alias("upper_case"),
        names.alias("names"),
    )
    # Names equal to their predecessor in sorted order occur more than once.
    repeated = _with_value(
        F.array_sort("names"),
        lambda ordered: F.array_distinct(F.filter(ordered, lambda name, i: name == F.get(ordered, i - 1))),
    )
    out = out.select(
        "*",
        F.array_sort(F.array_except(expected, F.col("names"))).alias("missing"),
        F.array_sort(F.array_except(F.col("names"), expected)).alias("unexpected"),
        repeated.alias("repeated"),
    )
    ok = (F.size("missing") == 0) & (F.size("unexpected") == 0) & (F.size("repeated") == 0)
    return out.select(
        "*",
        ok.alias("header_ok"),
        (ok & (F.col("names") == expected)).alias("catalogue_order"),
    )


def file_descriptors(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Per file: header validity, field count and field index of each column."""
    expected = F.array(*[F.lit(n) for n in layout])
    checks = header_checks(lines, layout)
    return checks.select(
        "file_name",
        F.col("received_at").alias("header_received_at"),
        F.col("header_ok"),
        F.col("catalogue_order"),
        F.size("names").alias("n_fields"),
        _with_value(
            F.col("names"), lambda names: F.transform(expected, lambda n: F.array_position(names, n).cast("int"))
        ).alias("pos"),
    )


def _join_descriptors(data: DataFrame, desc: DataFrame) -> DataFrame:
    n_files = desc.limit(MAX_BROADCAST_FILES + 1).count()
    side = F.broadcast(desc) if n_files <= MAX_BROADCAST_FILES else desc
    return data.join(side, "file_name", "left")


def _field(k: int) -> Column:
    """Trimmed text of layout column ``k`` (0-based) of the current line."""
    return trimmed(F.element_at(F.col("_fields"), F.element_at(F.col("pos"), k + 1)))


def _parsed(text: Column, layout: Sequence[str]) -> Column:
    """The record in ``text``, whose fields are in layout order; empty fields become nulls.

    One ``from_csv`` parses all fields, where an expression for each of several hundred
    would take most of an intake's time.  It takes digits, signs and dots as numbers do,
    but quotes and exponents too, so texts with other characters need a check of their own.
    """
    schema = survey_schema(list(layout)).add(MISFIT, "string")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    return F.from_csv(text, ddl, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": MISFIT})


def validate_lines(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Judge every data line (line_no > 1) and parse the valid ones.

    Output: file_name, line_no, received_at, line, reason (null when valid),
    is_valid, tucaseid (valid lines only) and the values bound by header name
    in a ``_record`` struct, which holds no more than was readable of an invalid line.
    """
    desc = file_descriptors(lines, layout)
    data = lines.where(F.col("line_no") > 1).select(
        "file_name",
        "line_no",
        "received_at",
        "line",
        F.split(strip_cr(F.col("line")), ",", -1).alias("_fields"),
    )
    joined = _join_descriptors(data, desc)
    text = strip_cr(F.col("line"))
    whole = F.col("header_ok") & (F.size("_fields") == F.col("n_fields"))
    rearranged = F.array_join(F.transform("pos", lambda p: trimmed(F.element_at("_fields", p))), ",")
    ready = F.col("catalogue_order") & ~text.rlike(NOT_NUMERIC)
    ordered = joined.withColumn("_ordered", F.when(whole, F.when(ready, text).otherwise(rearranged)))
    parsed = ordered.withColumn("_record", _parsed(F.col("_ordered"), layout))
    reason = (
        F.when(F.col("header_ok").isNull() | ~F.col("header_ok"), F.lit(BAD_HEADER))
        .when(text.rlike(r"^\s*$"), F.lit(BLANK_LINE))
        .when(~whole, F.lit(FIELD_COUNT))
        .when(_field(layout.index(ID_COLUMN)) == "", F.lit(MISSING_ID))
        .when(F.col("_ordered").rlike(NOT_NUMERIC) | F.col("_record")[MISFIT].isNotNull(), F.lit(BAD_VALUE))
    )
    judged = parsed.select("file_name", "line_no", "received_at", "line", "_record", reason.alias("reason"))
    return judged.select(
        "*",
        F.col("reason").isNull().alias("is_valid"),
        F.when(F.col("reason").isNull(), F.col("_record")[ID_COLUMN]).alias(ID_COLUMN),
    )


def line_verdicts(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """file_name, line_no, tucaseid, is_valid, reason for every data line."""
    return validate_lines(lines, layout).select(
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        F.col(ID_COLUMN).cast("bigint").alias(ID_COLUMN),
        "is_valid",
        "reason",
    )


def typed_records(validated: DataFrame, layout: Sequence[str]) -> DataFrame:
    """One typed survey record per valid line, with its delivery coordinates.

    Columns: the layout columns with the survey types, then file_name,
    line_no, received_at.
    """
    # Spark would parse each line twice, for a filter and for the values; taken out of an
    # array that is null for invalid lines, the record is parsed once.
    valid = validated.select("file_name", "line_no", "received_at", F.inline(F.when(F.col("is_valid"), F.array("_record"))))
    return valid.select(
        *layout,
        "file_name",
        F.col("line_no").cast("bigint").alias("line_no"),
        "received_at",
    )


def quarantined_lines(validated: DataFrame) -> DataFrame:
    """Invalid lines with their reason and raw text."""
    return validated.where(~F.col("is_valid")).select(
        "file_name", F.col("line_no").cast("bigint").alias("line_no"), "reason", "line"
    )


def parse_lines(lines: DataFrame, layout: Sequence[str]) -> DataFrame:
    """Typed survey records from a table of raw CSV lines, bound by header name."""
    return typed_records(validate_lines(lines, layout), layout)
