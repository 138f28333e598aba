"""Delivered delimited files on storage, read as feed rows.

A delivered file becomes one row per line: its file name, its 1-based line number,
the raw line and the file's modification time as the arrival time, the same shape
as the stored feeds, so every scan and load works on either. Large files are split
across tasks by the text reader; line numbers are restored from each split's
offset in the file and the order of lines inside the split, numbered over range
partitions so no file is gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators.sequence import number_rows
from airlint.session import path_exists

# Extensions of delivered files, in the order they are looked for.
EXTENSIONS = (".dat", ".csv")


def find_delivered_file(
    spark: SparkSession, folders: Sequence[str], basename: str
) -> str | None:
    """The first existing ``<folder>/<basename><ext>``, folders in order, then
    extensions in order; None when there is none."""
    for folder in folders:
        for ext in EXTENSIONS:
            path = f"{folder.rstrip('/')}/{basename}{ext}"
            if path_exists(spark, path):
                return path
    return None


def read_delivered_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """(file_name, line_no, line, received_at) for every line of the given files.

    The text reader drops the line terminator (LF, CRLF or CR). ``file_name`` is the
    base name of the file and ``received_at`` its modification time.
    """
    if isinstance(paths, str):
        paths = [paths]
    raw = spark.read.text(list(paths)).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("received_at"),
        # Increases with the position of a line inside its split.
        F.monotonically_increasing_id().alias("_in_split"),
    )
    numbered = number_rows(raw, order=["_block", "_in_split"], groups=["_path"],
                           position="line_no")
    return numbered.select("file_name", "line_no", "line", "received_at")
