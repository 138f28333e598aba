"""Run stamps and the validation history.

The history is append-only: a run adds its six stamped rows as new files and old
rows are never rewritten. It grows by six rows per run, not with the data, so the
per-run views below use ordinary windows over it.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

TIMESTAMP_FORMAT = "%Y-%m-%d %H:%M:%S"  # Run_Timestamp, e.g. 2025-01-15 12:00:00
RUN_ID_FORMAT = "%Y%m%dT%H%M%SZ"  # Run_ID, e.g. 20250115T120000Z


def run_stamp(at: datetime) -> tuple[str, str]:
    """The (Run_Timestamp, Run_ID) texts of one run instant, in UTC."""
    if at.tzinfo is None:
        at = at.replace(tzinfo=timezone.utc)
    at = at.astimezone(timezone.utc)
    return at.strftime(TIMESTAMP_FORMAT), at.strftime(RUN_ID_FORMAT)


def stamp(summary: DataFrame, at: datetime, run_id: str | None = None) -> DataFrame:
    """Add one run instant's Run_Timestamp and Run_ID to every summary row."""
    ts, rid = run_stamp(at)
    return summary.select(
        "Anomaly_Type",
        F.col("Count").cast("bigint").alias("Count"),
        F.lit(ts).alias("Run_Timestamp"),
        F.lit(run_id or rid).alias("Run_ID"),
    )


def with_history(history: DataFrame, stamped: DataFrame) -> DataFrame:
    """Old rows unchanged plus the new ones, aligned by column name."""
    return history.unionByName(stamped, allowMissingColumns=True).select(
        "Anomaly_Type", "Count", "Run_Timestamp", "Run_ID"
    )


def latest_run(history: DataFrame) -> DataFrame:
    """Distinct rows of the run with the greatest Run_Timestamp text."""
    last = history.agg(F.max("Run_Timestamp")).scalar()
    return history.where(F.col("Run_Timestamp") == last).distinct()


def deltas(history: DataFrame) -> DataFrame:
    """Each distinct (run, type, count) with the count of the same type in the nearest
    earlier Run_Timestamp.

    When an earlier stamp holds several distinct rows of the type (a run logged twice
    with different values), the one with the greatest Run_ID, then greatest Count,
    nulls last, stands for that stamp.
    """
    rows = history.select("Run_Timestamp", "Run_ID", "Anomaly_Type", "Count").distinct()
    pick = Window.partitionBy("Anomaly_Type", "Run_Timestamp").orderBy(
        F.desc_nulls_last("Run_ID"), F.desc_nulls_last("Count"))
    per_stamp = rows.withColumn("_pick", F.row_number().over(pick)).where("_pick = 1")
    previous = F.lag("Count").over(Window.partitionBy("Anomaly_Type").orderBy("Run_Timestamp"))
    prior = per_stamp.select("Anomaly_Type", "Run_Timestamp", previous.alias("previous_count"))
    return rows.join(prior, ["Anomaly_Type", "Run_Timestamp"]).select(
        "Run_Timestamp", "Run_ID", "Anomaly_Type", "Count", "previous_count",
        (F.col("Count") - F.col("previous_count")).alias("change"),
    )


def run_status(history: DataFrame) -> DataFrame:
    """One row per (Run_Timestamp, Run_ID): rows, checks, failed checks, repeats, total."""
    run = ["Run_Timestamp", "Run_ID"]
    copies = history.groupBy(*run, "Anomaly_Type", "Count").agg(
        F.count(F.lit(1)).alias("_copies")
    )
    return copies.groupBy(*run).agg(
        F.sum("_copies").cast("bigint").alias("rows"),
        F.count_distinct("Anomaly_Type").cast("bigint").alias("checks"),
        F.count_distinct(F.when(F.col("Count").isNull(), F.col("Anomaly_Type")))
        .cast("bigint").alias("failed_checks"),
        (F.max("_copies") > 1).alias("logged_twice"),
        F.coalesce(F.sum(F.col("Count") * F.col("_copies")), F.lit(0))
        .cast("bigint").alias("total_count"),
    )
