"""Parsing uploaded space-separated impression files into typed rows.

Input is one row per text line: ``file_name``, ``line_no`` (1-based) and
``line``.  Line 1 of a file is its header; it names the columns and their
order.  Every other line becomes a typed row, a quarantined line with a
reason, or is skipped (blank lines and repeated headers), so the three
outcomes account for every line.  Parsing is pure Spark SQL: the headers
(one row per file) are joined to their lines and each field is checked
with a pattern and a ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabflow.schemas import IMPRESSION_COLUMNS

# Accepted text of numeric fields: an optional minus sign and ASCII digits,
# for doubles optionally followed by a point and more digits.
LONG_PATTERN = r"\A-?[0-9]+\z"
DOUBLE_PATTERN = r"\A-?[0-9]+(\.[0-9]+)?\z"
BLANK_PATTERN = r"^\s*$"
BYTE_ORDER_MARK = "\ufeff"

VALID, QUARANTINED, SKIPPED = "valid", "quarantined", "skipped"

OUTPUT_COLUMNS = ["file_name", "line_no", *[n for n, _ in IMPRESSION_COLUMNS]]
QUARANTINE_COLUMNS = ["file_name", "line_no", "line", "reason"]


def drop_trailing_cr(c: Column) -> Column:
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)


def drop_leading_bom(c: Column) -> Column:
    return F.when(c.startswith(BYTE_ORDER_MARK), c.substr(F.lit(2), F.length(c))).otherwise(c)


def attach_headers(lines: DataFrame) -> DataFrame:
    """Give every line the raw text of its file's line 1 as ``header_line``.

    The header lines (one per file) are joined to all lines of their file;
    a file without line 1 gets a null header.
    """
    heads = lines.where(F.col("line_no") == 1).select("file_name", F.col("line").alias("header_line"))
    return lines.join(heads, "file_name", "left").select("file_name", "line_no", "line", "header_line")


def _field_ok(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.LongType):
        return value.rlike(LONG_PATTERN) & value.try_cast("bigint").isNotNull()
    if isinstance(dtype, T.DoubleType):
        return value.rlike(DOUBLE_PATTERN) & value.try_cast("double").isNotNull()
    return F.length(value) > 0


def _typed(value: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.StringType):
        return value
    return value.try_cast(dtype.simpleString())


def parse_lines_with_header(lines: DataFrame, columns=IMPRESSION_COLUMNS) -> DataFrame:
    """Classify and type lines that carry their file's ``header_line``.

    The header, with one leading byte-order mark and one trailing carriage
    return dropped, is usable when its space-separated names are exactly
    the expected columns, each once, in any order; it then gives each
    column's field position.  Typed columns are filled only for valid
    lines.  Only row-level expressions are used, so the same parse serves
    batch and streaming input.
    """
    names = [n for n, _ in columns]
    header = drop_trailing_cr(drop_leading_bom(F.col("header_line")))
    raw_header = drop_trailing_cr(F.col("header_line"))
    head_fields = F.split(header, " ", -1)
    header_ok = F.coalesce(F.array_sort(head_fields) == F.array_sort(F.array(*[F.lit(n) for n in names])),
                           F.lit(False))
    data = lines.withColumns({
        "_header": header, "_raw_header": raw_header, "_header_ok": header_ok,
        "_names": head_fields, "_body": drop_trailing_cr(F.col("line")),
    }).withColumn("_fields", F.split(F.col("_body"), " ", -1))
    # The fields in column order, found once per line.
    ordered = F.transform(F.array(*[F.lit(name) for name in names]),
                          lambda name: F.try_element_at(F.col("_fields"), F.array_position(F.col("_names"), name).cast("int")))
    data = data.withColumn("_values", F.when(F.col("_header_ok"), ordered))
    n = len(columns)
    value = {name: F.get(F.col("_values"), F.lit(i)) for i, name in enumerate(names)}
    bad_field = None
    for name, dtype in reversed(columns):
        cond = ~_field_ok(value[name], dtype)
        bad_field = F.when(cond, F.lit(f"bad value in {name}")) if bad_field is None else \
            F.when(cond, F.lit(f"bad value in {name}")).otherwise(bad_field)
    is_header = F.col("line_no") == 1
    repeated_header = (F.col("_body") == F.col("_header")) | (F.col("_body") == F.col("_raw_header"))
    reason = (F.when(F.col("header_line").isNull(), F.lit("file has no header line"))
               .when(~F.col("_header_ok"), F.lit("header does not name the expected columns"))
               .when(is_header, F.lit("header line"))
               .when(F.col("_body").rlike(BLANK_PATTERN), F.lit("blank line"))
               .when(repeated_header, F.lit("repeated header"))
               .when(F.size(F.col("_fields")) != n,
                     F.concat(F.lit(f"expected {n} fields, found "), F.size(F.col("_fields")).cast("string")))
               .otherwise(bad_field))
    status = (F.when(F.col("header_line").isNull() | ~F.col("_header_ok"), F.lit(QUARANTINED))
               .when(is_header | F.col("_body").rlike(BLANK_PATTERN) | repeated_header, F.lit(SKIPPED))
               .when(reason.isNull(), F.lit(VALID))
               .otherwise(F.lit(QUARANTINED)))
    data = data.withColumn("status", status).withColumn("reason", F.when(F.col("status") != F.lit(VALID), reason))
    typed = [F.when(F.col("status") == VALID, _typed(value[name], dtype)).alias(name) for name, dtype in columns]
    return data.select("file_name", "line_no", "line", "status", "reason", *typed)


def parse_impression_lines(lines: DataFrame, columns=IMPRESSION_COLUMNS) -> DataFrame:
    """Every input line with ``status``, ``reason`` and the typed columns."""
    return parse_lines_with_header(attach_headers(lines), columns)


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == VALID).select(*OUTPUT_COLUMNS)


def quarantined_lines(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("status") == QUARANTINED).select(*QUARANTINE_COLUMNS)


def ingest_lines(lines: DataFrame, out_dir: str) -> dict[str, str]:
    """Parse once, then write the valid rows and the quarantine below ``out_dir``.

    The parsed lines are written first, so both outputs come from one pass
    over the input.
    """
    spark = lines.sparkSession
    parsed_path, rows_path, quarantine_path = f"{out_dir}/parsed", f"{out_dir}/rows", f"{out_dir}/quarantine"
    parse_impression_lines(lines).write.mode("overwrite").parquet(parsed_path)
    parsed = spark.read.parquet(parsed_path)
    valid_rows(parsed).write.mode("overwrite").parquet(rows_path)
    quarantined_lines(parsed).write.mode("overwrite").parquet(quarantine_path)
    return {"parsed": parsed_path, "rows": rows_path, "quarantine": quarantine_path}
