"""Group counts, whole-table statistics, sigma outliers and rankings.

Counting is a grouped aggregate, so Spark combines partial counts on the map side
and a hot key costs one small row per partition, not a skewed task. Whole-table
statistics are one aggregate row (number of groups, sum, sum of squares) that
Spark combines from per-partition partial sums; its three whole numbers become
literals of the row-level plan. The counts are stored once for both. Global ranks come from a histogram of the counts.
Neither moves all groups into a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlint.functions.stats import SigmaBand
from airlint.session import shared_dir

WHOLE = T.DecimalType(38, 0)


def group_counts(
    df: DataFrame, keys: Sequence[str] | str, name: str, null_keys: str = "keep"
) -> DataFrame:
    """Rows per distinct key. With ``null_keys="keep"`` a null key is a group of its
    own; with ``"drop"`` rows with any null key are left out first."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    if null_keys not in ("keep", "drop"):
        raise ValueError("null_keys must be 'keep' or 'drop'")
    if null_keys == "drop":
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias(name))


def global_stats(counts: DataFrame, value: str) -> DataFrame:
    """One row: the number of groups ``n``, the sum ``s`` and sum of squares ``q``."""
    v = F.col(value).cast(WHOLE)
    return counts.agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.coalesce(F.sum(v), F.lit(0).cast(WHOLE)).alias("s"),
        F.coalesce(F.sum(v * v), F.lit(0).cast(WHOLE)).alias("q"),
    )


def stored(counts: DataFrame) -> DataFrame:
    """The counts kept in the shared checkpoint folder, so that what they were counted from is read once."""
    shared_dir(counts.sparkSession)
    return counts.checkpoint(eager=True)


def sigma_band(counts: DataFrame, value: str, k: int = 2) -> SigmaBand:
    """Compute n, sum and sum of squares of ``value`` in one aggregate (an action)."""
    row = global_stats(counts, value).first()
    return SigmaBand(int(row["n"]), int(row["s"]), int(row["q"]), k)


def with_global_stats(
    counts: DataFrame,
    value: str,
    avg_name: str = "avg_routes",
    std_name: str = "std_routes",
    band: SigmaBand | None = None,
) -> DataFrame:
    """Attach the mean and population deviation of ``value`` over all rows to every row."""
    if band is None:
        counts = stored(counts)
        band = sigma_band(counts, value)
    return counts.withColumns(
        {avg_name: F.lit(band.mean()).cast("double"),
         std_name: F.lit(band.deviation()).cast("double")}
    )


def sigma_outliers(
    counts: DataFrame,
    value: str,
    k: int = 2,
    avg_name: str = "avg_routes",
    std_name: str = "std_routes",
) -> DataFrame:
    """Rows whose ``value`` lies strictly more than ``k`` population deviations from
    the mean of all rows, decided exactly. Outliers stay in the statistics."""
    counts = stored(counts)
    band = sigma_band(counts, value, k)
    return with_global_stats(counts, value, avg_name, std_name, band).where(
        band.flags(F.col(value))
    )


def rank_by_count(
    counts: DataFrame, value: str, rank_name: str, method: str = "rank"
) -> DataFrame:
    """Rank every row by descending ``value``.

    ``method="rank"`` gives ties one rank and leaves gaps (6, 4, 4, 2 rank 1, 2, 2, 4);
    ``"dense"`` leaves none (1, 2, 2, 3). The rank is read off a histogram of the
    values: N counted rows have at most sqrt(2N) distinct counts, so the histogram
    is small enough to order in one partition, and for Spark to broadcast back.
    """
    if method not in ("rank", "dense"):
        raise ValueError("method must be 'rank' or 'dense'")
    hist = counts.groupBy(value).agg(F.count(F.lit(1)).alias("_groups"))
    order = Window.orderBy(F.desc(value))
    if method == "rank":
        before = F.sum("_groups").over(order.rowsBetween(Window.unboundedPreceding, -1))
        rank = F.coalesce(before, F.lit(0)) + 1
    else:
        rank = F.row_number().over(order)
    hist = hist.select(value, rank.cast("bigint").alias(rank_name))
    return counts.join(hist, value)


def top_by_count(
    counts: DataFrame, key: str, value: str, rank_name: str, n: int = 10, method: str = "rank"
) -> DataFrame:
    """The ``n`` rows with the largest ``value``, ties at the cut going to the smaller key
    (null last), each with its rank over all rows.

    Every row with a larger value precedes a row in this order, so ranking within the
    kept prefix gives the global rank; Spark keeps only the top rows of each partition.
    """
    top = counts.orderBy(F.desc(value), F.asc_nulls_last(key)).limit(n)
    order = Window.orderBy(F.desc(value))
    rank = F.rank() if method == "rank" else F.dense_rank()
    return top.withColumn(rank_name, rank.over(order).cast("bigint"))
