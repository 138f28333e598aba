"""Figures for every column of a table, in one pass over it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile_columns(df: DataFrame, table: str) -> DataFrame:
    """One row per text or number column: rows, nulls, distinct_values, the range of numbers or text lengths, and empty.

    Every row is turned into one pair of column and value per column, and equal pairs are counted
    where they are read, so frequent values cost little. Distinct counts are exact. ``empty`` counts
    texts that are empty or hold only blanks. An empty table has a row per column with zeros.
    """
    columns = df.sparkSession.createDataFrame(
        [(table, f.name, isinstance(f.dataType, T.StringType)) for f in df.schema], "table string, column string, text boolean")
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value")) for c in df.columns])
    counted = df.select(F.inline(pairs)).groupBy("column", "value").agg(F.count("*").alias("n"))
    number, length = F.expr("try_cast(value AS double)"), F.char_length("value").cast("long")
    figures = counted.groupBy("column").agg(
        F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n"))).alias("nulls"), F.count("value").alias("distinct_values"),
        F.min(number).alias("min_number"), F.max(number).alias("max_number"), F.min(length).alias("min_length"), F.max(length).alias("max_length"),
        F.sum(F.when(F.trim("value") == "", F.col("n"))).alias("empty"))
    joined = columns.join(figures, "column", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
    only = lambda kind, c: F.when(kind, F.col(c)).alias(c)
    text = F.col("text")
    return joined.select("table", "column", zero("rows"), zero("nulls"), zero("distinct_values"), only(~text, "min_number"), only(~text, "max_number"),
                         only(text, "min_length"), only(text, "max_length"), F.when(text, zero("empty")).alias("empty"))
