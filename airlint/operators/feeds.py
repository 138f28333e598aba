"""Per-file and per-line views of the delivery feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The stamp inside a delivered file's name: prefix_YYYYMMDD_HHMMSS_serial.ext
_STAMP = r"_([0-9]{8}_[0-9]{6})"


def file_stamp(name: Column) -> Column:
    """The stamp in a file name as timestamp_ntz, null when absent."""
    text = F.regexp_extract(name, _STAMP, 1)
    return F.when(text != "", F.try_to_timestamp(text, F.lit("yyyyMMdd_HHmmss"))).cast(
        "timestamp_ntz"
    )


def whole_seconds_between(start: Column, end: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(1_000_000)).cast("bigint")


def file_summary(feed: DataFrame, typed: DataFrame, label: str) -> DataFrame:
    """One row per delivered file: deliveries, lines, exact repeats, malformed lines,
    first and last arrival and the delay of the first arrival after the stamp."""
    per_file = feed.groupBy("file_name").agg(
        F.count_distinct("received_at").cast("bigint").alias("deliveries"),
        F.count_distinct("line_no").cast("bigint").alias("lines"),
        (F.count(F.lit(1)) - F.count_distinct("line_no", "received_at"))
        .cast("bigint").alias("repeated_rows"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    malformed = typed.groupBy("file_name").agg(
        F.count_if("malformed").cast("bigint").alias("malformed")
    )
    out = per_file.join(malformed, "file_name", "left")
    return out.select(
        F.lit(label).alias("feed"),
        "file_name",
        "deliveries",
        "lines",
        "repeated_rows",
        F.coalesce("malformed", F.lit(0)).cast("bigint").alias("malformed"),
        "first_received",
        "last_received",
        whole_seconds_between(file_stamp(F.col("file_name")), F.col("first_received"))
        .alias("delay_seconds"),
    )


def changed_lines(feed: DataFrame, label: str) -> DataFrame:
    """Lines whose text differs between deliveries, with the first and last versions."""
    per_line = feed.groupBy("file_name", "line_no").agg(
        F.count_distinct("line").alias("_texts"),
        F.min(F.struct("received_at", "line")).alias("_first"),
        F.max(F.struct("received_at", "line")).alias("_last"),
    )
    return per_line.where(F.col("_texts") > 1).select(
        F.lit(label).alias("feed"),
        "file_name",
        "line_no",
        F.col("_first.line").alias("first_line"),
        F.col("_last.line").alias("last_line"),
        F.col("_first.received_at").alias("first_received"),
        F.col("_last.received_at").alias("last_received"),
    )


def bad_lines(typed: DataFrame, label: str, key: str | None, expected_fields: int) -> DataFrame:
    """Parsed lines with the wrong field count or (when ``key`` is given) a null key."""
    bad = F.col("malformed")
    if key is not None:
        bad = bad | F.col(key).isNull()
    return typed.where(bad).select(
        F.lit(label).alias("feed"),
        "file_name",
        "line_no",
        "field_count",
        F.when(F.col("field_count") != expected_fields, "field_count")
        .otherwise("bad_key").alias("reason"),
        "line",
    )
