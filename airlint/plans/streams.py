"""Streaming jobs over the delivery feeds, run to completion on what has arrived.

Each job starts a Structured Streaming query on a feed with its own checkpoint,
processes every available file, and returns the state the stream maintains. Run
again with the same folders, a query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.plans.ingest import enforce_primary_key_airlines, enforce_primary_key_airports
from airlint.schemas import FEEDS, TABLES
from airlint.session import new_run_dir
from airlint.sources.tables import read_table
from airlint.streaming import feeds as SF


def feed_glob(data_dir: str, table: str) -> str:
    """A glob naming exactly one stored feed file; the file source reads folders or globs."""
    return f"{data_dir.rstrip('/')}/{FEEDS[table]}.[p]arquet"


def stream_route_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream route lines, validate them against stored plus newly accepted parents, and
    keep the accepted routes with stable new Route_IDs."""
    root = new_run_dir(spark, "stream_route_ingest")
    accepted = {"airports": enforce_primary_key_airports, "airlines": enforce_primary_key_airlines}
    for table, new in accepted.items():
        # Stored, or every batch would parse the parents' feeds again.
        key = TABLES[table].key
        read_table(spark, data_dir, table).select(key).unionByName(new(spark, data_dir).select(key)).write.parquet(f"{root}/{table}")
    airports, airlines = (spark.read.parquet(f"{root}/{table}") for table in accepted)
    sink = SF.RouteIngest(root, read_table(spark, data_dir, "routes"), airports, airlines)
    SF.run_stream(SF.read_feed_stream(spark, feed_glob(data_dir, "routes")), sink,
                  f"{root}/checkpoint")
    return sink.result(spark)


def stream_airport_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream airport lines into the stored airports, inserting new keys only."""
    root = new_run_dir(spark, "stream_airport_merge")
    sink = SF.AirportMerge(root, read_table(spark, data_dir, "airports"))
    SF.run_stream(SF.read_feed_stream(spark, feed_glob(data_dir, "airports")), sink,
                  f"{root}/checkpoint")
    return sink.result(spark)


def stream_anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the six-row summary of stored plus streamed routes current."""
    root = new_run_dir(spark, "stream_anomaly_summary")
    sink = SF.SummaryKeeper(
        root,
        read_table(spark, data_dir, "routes"),
        read_table(spark, data_dir, "airports"),
        read_table(spark, data_dir, "airlines"),
    )
    SF.run_stream(SF.read_feed_stream(spark, feed_glob(data_dir, "routes")), sink,
                  f"{root}/checkpoint")
    return sink.result(spark)


def stream_feed_arrivals_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered route lines per hour of file stamp, dropping lines later than a one-day
    watermark on the stamp."""
    root = new_run_dir(spark, "stream_feed_arrivals_hourly")
    sink = SF.WindowUpserts(root)
    stream = SF.hourly_arrivals(SF.read_feed_stream(spark, feed_glob(data_dir, "routes")))
    SF.run_windowed(stream, sink, f"{root}/checkpoint")
    return sink.result(spark).withColumn("lines", F.col("lines").cast("bigint"))
