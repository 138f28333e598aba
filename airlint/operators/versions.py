"""The history of keyed rows, read off repeated deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.operators.sequence import number_rows


def versions(rows: DataFrame, key: str, since: str, values: Sequence[str]) -> DataFrame:
    """One row per version of each key: key, version, ``values``, valid_from and valid_to.

    ``rows`` hold at most one row per key and ``since``, the time from which it counts; null comes first. A row with the
    values of the one before it starts no version. Rows meet their neighbours by their
    number within the key, so a key with very many rows is spread over many tasks.
    """
    numbered = number_rows(rows.select(key, since, F.struct(*values).alias("now")), [since], [key], "turn")
    before = numbered.select(key, (F.col("turn") + 1).alias("turn"), F.col("now").alias("before"))
    joined = numbered.join(before, [key, "turn"], "left")
    changed = joined.where((F.col("turn") == 1) | ~F.col("now").eqNullSafe(F.col("before"))).select(key, since, "now")
    found = number_rows(changed, [since], [key], "version")
    after = found.select(key, (F.col("version") - 1).alias("version"), F.col(since).alias("valid_to"))
    return found.join(after, [key, "version"], "left").select(key, "version", "now.*", F.col(since).alias("valid_from"), "valid_to")
