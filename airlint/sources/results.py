"""Writing check results and reading them back.

Results are written as folders of part files, never collected to the driver.
Comma-separated output quotes with ``"`` and doubles inner quotes, keeps blanks,
writes null as ``\\N`` (the null token of the delivered files) and empty text as
``""``, so a read with the same declared schema gives back the same rows.

A named result is written to a new folder each time. Once that is complete, an empty marker
file beside it, whose name ends with the folder's, makes it the newest one in a single step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlint.sources.attempts import mark, marked, new_attempt

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}


def write_result(df: DataFrame, path: str, fmt: str = "csv", mode: str = "errorifexists") -> int:
    """Write ``df`` to a new folder ``path``; return the rows written.

    The count is observed during the write itself, so the result is computed once.
    Jobs write each run's results into a fresh run folder, so a new run replaces
    what a reader sees without removing an earlier run's files.
    """
    seen = Observation(f"rows_{uuid.uuid4().hex}")
    observed = df.observe(seen, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode(mode)
    if fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    elif fmt == "parquet":
        writer.parquet(path)
    else:
        raise ValueError(f"unknown format {fmt}")
    return int(seen.get["rows"])


def read_result(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """Read a written result back with its declared schema.

    CSV columns are found by their header, in any order; one that a file lacks is null.
    """
    if fmt == "parquet":
        return spark.read.schema(schema).parquet(path)
    found = spark.read.options(**CSV_OPTIONS).option("multiLine", "true").option("mode", "FAILFAST").csv(path)
    return found.select(*[
        (F.col(f"`{f.name}`") if f.name in found.columns else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema
    ])


def write_named(df: DataFrame, root: str, name: str, fmt: str = "csv") -> tuple[int, str]:
    """Write ``df`` and make it the newest result of that name; return its rows and its folder."""
    path = new_attempt(f"{root}/{name}")
    rows = write_result(df, path, fmt)
    mark(df.sparkSession, path)
    return rows, path


def read_named(spark: SparkSession, root: str, name: str, schema: T.StructType, fmt: str = "csv") -> DataFrame:
    """The newest complete result of that name."""
    path = marked(spark, f"{root}/{name}")
    if path is None:
        raise FileNotFoundError(f"no result named {name} in {root}")
    return read_result(spark, path, schema, fmt)


def same_rows(a: DataFrame, b: DataFrame) -> DataFrame:
    """One row: rows of each side and whether they are equal as multisets."""
    extra = a.exceptAll(b).agg(F.count(F.lit(1)).alias("n")).scalar()
    missing = b.exceptAll(a).agg(F.count(F.lit(1)).alias("n")).scalar()
    left = a.agg(F.count(F.lit(1))).scalar()
    return a.sparkSession.range(1).select(
        left.cast("bigint").alias("rows"),
        ((extra == 0) & (missing == 0)).alias("round_trip_equal"),
    )
