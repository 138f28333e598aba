"""Typed and raw scans of delivered feed lines.

A feed holds one row per delivered line: file name, line number, raw text and
arrival time. A redelivered file replaces its earlier lines, so each scan first
keeps the latest delivery of every (file_name, line_no). Lines are then split by
the file dialect and mapped to the stored table's columns by position, entirely
with built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlint.functions.parse import (
    clip_text,
    field,
    parse_decimal,
    parse_whole_int,
    split_fields,
    strip_trailing_cr,
)
from airlint.operators.keys import latest_delivery
from airlint.schemas import TABLES, TableSpec


def convert(text, column) -> object:
    """Convert one field's text to a stored column's declared type."""
    dt = column.dtype
    if isinstance(dt, T.LongType):
        return parse_whole_int(text)
    if isinstance(dt, T.IntegerType):
        return parse_whole_int(text).cast(T.IntegerType())
    if isinstance(dt, T.DecimalType):
        return parse_decimal(text, dt.precision, dt.scale)
    return clip_text(text, column.max_chars)


def parse_lines(lines: DataFrame, spec: TableSpec, backslash_escapes: bool = True) -> DataFrame:
    """Typed rows of ``spec``'s file columns from (file_name, line_no, line) rows.

    Adds ``malformed`` (field count differs from the file's column count),
    ``field_count`` and keeps the raw ``line``.
    """
    cols = spec.file_columns
    fields = split_fields(strip_trailing_cr(F.col("line")), backslash_escapes)
    with_fields = lines.withColumn("_fields", fields)
    typed = [
        convert(field(F.col("_fields"), i + 1), c).alias(c.name) for i, c in enumerate(cols)
    ]
    count = F.size("_fields").cast("int")
    extra = [c for c in lines.columns if c not in ("file_name", "line_no", "line")]
    return with_fields.select(
        "file_name",
        "line_no",
        *typed,
        (count != len(cols)).alias("malformed"),
        count.alias("field_count"),
        "line",
        *extra,
    )


def scan_typed(feed: DataFrame, table: str) -> DataFrame:
    """Latest delivery of every line, parsed as typed rows of ``table``."""
    return parse_lines(latest_delivery(feed), TABLES[table])


def typed_columns(table: str) -> list[str]:
    return ["file_name", "line_no", *[c.name for c in TABLES[table].file_columns], "malformed"]


def scan_raw(feed: DataFrame, table: str) -> DataFrame:
    """Latest delivery of every line as text fields by position.

    Only ``\\N``, empty and ``""`` become null; other text, ``NA`` and ``N/A``
    included, is kept exactly. Backslash is an ordinary character. Nothing is
    converted or truncated; missing fields are null and surplus ones dropped.
    """
    cols = TABLES[table].file_columns
    fields = split_fields(strip_trailing_cr(F.col("line")), backslash_escapes=False)
    return latest_delivery(feed).withColumn("_fields", fields).select(
        "file_name",
        "line_no",
        *[field(F.col("_fields"), i + 1).alias(c.name) for i, c in enumerate(cols)],
    )
