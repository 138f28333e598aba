"""Structured Streaming jobs over delivered feed lines.

Each job reads a feed with the file source and handles every micro-batch in
``foreachBatch``. Everything a batch writes goes to new attempt folders under its
batch id, and a batch reads only what earlier batches wrote. A batch replayed
after a restart from the query checkpoint computes the same rows again into a new
attempt; readers take one complete attempt per batch, so no line is lost or
counted twice and nothing written is removed.

State is kept as versions of feed lines: batch ``e`` writes the lines it brings,
newer than any earlier version, under ``lines/batch=e``.
The current version of a line is its latest received_at over all batches. A
batch looks up earlier versions by joining the state with its own (file_name,
line_no) keys. Batches are bounded by size, not by number of files, so that many
small files don't make many batches, each of which reads the state. The highest
Route_ID handed out so far is kept in a one-row file per batch, so only the first
batch scans the stored routes for it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators.feeds import file_stamp
from airlint.operators.keys import (
    enforce_primary_key,
    flag_unmatched,
    latest_delivery,
)
from airlint.operators.sequence import number_rows
from airlint.operators.summary import ROUTE_KEYS, anomaly_summary_of_triples, triple_counts
from airlint.schemas import AIRPORTS, FEED_SCHEMA, ROUTES
from airlint.session import shared_dir
from airlint.sources.attempts import committed_batches, new_attempt, read_batches
from airlint.sources.feeds import parse_lines

LINE = ["file_name", "line_no"]
ROUTE_FILE_COLUMNS = [c.name for c in ROUTES.file_columns]


def read_feed_stream(spark: SparkSession, path: str, batch_bytes: int = 64 << 20) -> DataFrame:
    """A feed as a stream with the file source; ``path`` is a folder or a glob.

    Each micro-batch takes new files of up to ``batch_bytes`` together, and at least one,
    which bounds what one batch joins against the kept state.
    """
    return (
        spark.readStream.schema(FEED_SCHEMA)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(path)
    )


def run_stream(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _current(versions: DataFrame, columns: list[str]) -> DataFrame:
    """The latest version of every line (greatest received_at, then batch)."""
    latest = versions.groupBy(*LINE).agg(
        F.max(F.struct("received_at", "batch", *columns)).alias("_v")
    )
    return latest.select(*LINE, "_v.received_at", "_v.batch", *[f"_v.{c}" for c in columns])


@dataclass
class RouteIngest:
    """Validate streamed route lines against the parents and keep accepted routes.

    A line first seen gets a new Route_ID after every ID already given out; a
    redelivered line keeps its Route_ID and takes its new values.
    """

    root: str
    stored_routes: DataFrame
    airport_keys: DataFrame
    airline_keys: DataFrame

    @property
    def lines_path(self) -> str:
        return f"{self.root}/lines"

    @property
    def high_water_path(self) -> str:
        return f"{self.root}/high_water"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_lines(latest_delivery(batch), ROUTES).select(
            *LINE, *ROUTE_FILE_COLUMNS, "malformed", "line", "received_at"
        )
        earlier = read_batches(spark, self.lines_path, before=batch_id)
        touched = parsed.select(*LINE)
        if earlier is not None:
            prior = _current(earlier.join(touched, LINE), ["Route_ID"]).select(
                *LINE, F.col("received_at").alias("_prior_at"), "Route_ID"
            )
        else:
            prior = spark.createDataFrame([], "file_name string, line_no bigint, "
                                              "_prior_at timestamp_ntz, Route_ID bigint")
        marks = read_batches(spark, self.high_water_path, before=batch_id)
        used = (marks.agg(F.max("high_water")) if marks is not None
                else self.stored_routes.agg(F.coalesce(F.max("Route_ID"), F.lit(0)))).first()[0]
        # Several steps below read these lines, which are parsed once.
        shared_dir(spark)
        incoming = parsed.join(prior, LINE, "left").where(
            F.col("_prior_at").isNull() | (F.col("received_at") > F.col("_prior_at"))
        ).checkpoint()
        known = incoming.where(F.col("Route_ID").isNotNull())
        fresh = number_rows(
            incoming.where(F.col("Route_ID").isNull()).drop("Route_ID"),
            order=LINE, position="Route_ID", start=used,
        )
        versions = known.unionByName(fresh).drop("_prior_at")
        flagged = flag_unmatched(
            versions,
            [("Airline_ID", self.airline_keys, "bad_airline"),
             ("Source_airport_ID", self.airport_keys, "bad_source"),
             ("Destination_airport_ID", self.airport_keys, "bad_destination")],
        ).withColumn(
            "accepted", ~(F.col("bad_airline") | F.col("bad_source") | F.col("bad_destination"))
        )
        lines = new_attempt(f"{self.lines_path}/batch={batch_id}")
        flagged.write.mode("errorifexists").parquet(lines)
        written = spark.read.parquet(lines)
        written.agg(
            F.greatest(F.max("Route_ID"), F.lit(used).cast("bigint")).alias("high_water")
        ).write.mode("errorifexists").parquet(
            new_attempt(f"{self.high_water_path}/batch={batch_id}"))
        written.where(~F.col("accepted") | F.col("malformed")).select(
            *LINE, "line", "malformed", "bad_airline", "bad_source", "bad_destination"
        ).write.mode("errorifexists").parquet(
            new_attempt(f"{self.root}/quarantine/batch={batch_id}"))

    def result(self, spark: SparkSession) -> DataFrame:
        cols = ["Route_ID", *ROUTE_FILE_COLUMNS, "accepted"]
        current = _current(read_batches(spark, self.lines_path), cols)
        return current.where(F.col("accepted")).select("Route_ID", *LINE, *ROUTE_FILE_COLUMNS)


@dataclass
class AirportMerge:
    """Keep the stored airports plus, per new ID, the first feed line in file order."""

    root: str
    stored: DataFrame

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_lines(latest_delivery(batch), AIRPORTS)
        parsed.write.mode("errorifexists").parquet(
            new_attempt(f"{self.root}/lines/batch={batch_id}"))
        lines = read_batches(spark, f"{self.root}/lines", upto=batch_id)
        current = _current(lines, [c for c in parsed.columns if c not in (*LINE, "received_at")])
        keyed = enforce_primary_key(current.drop("batch", "received_at"), "Airport_ID", self.stored)
        keyed.accepted.select(*AIRPORTS.names).write.mode("errorifexists").parquet(
            new_attempt(f"{self.root}/inserted/batch={batch_id}"))
        bad = current.where(F.col("malformed")).select(
            *LINE, F.lit("malformed").alias("reason"), "line")
        conflicts = keyed.rejected.select(*LINE, "reason", "line")
        bad.unionByName(conflicts).write.mode("errorifexists").parquet(
            new_attempt(f"{self.root}/quarantine/batch={batch_id}"))

    def result(self, spark: SparkSession) -> DataFrame:
        # The newest batch counts even if a redelivery left it without new airports.
        done = committed_batches(spark, f"{self.root}/inserted")
        return self.stored.select(*AIRPORTS.names).unionByName(
            spark.read.parquet(done[max(done)]).select(*AIRPORTS.names)
        )


@dataclass
class SummaryKeeper:
    """Keep the six-row anomaly summary of stored plus streamed routes current.

    The summary is a function of route counts per (airline, source, destination)
    triple, so each batch writes only count changes: +1 for the triple of each new
    line version and -1 for the triple of the version it replaces.
    """

    root: str
    stored_routes: DataFrame
    airports: DataFrame
    airlines: DataFrame

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        parsed = parse_lines(latest_delivery(batch), ROUTES).select(
            *LINE, *ROUTE_KEYS, "received_at")
        earlier = read_batches(spark, f"{self.root}/lines", before=batch_id)
        if earlier is not None:
            prior = _current(earlier.join(parsed.select(*LINE), LINE), ROUTE_KEYS)
            prior = prior.select(*LINE, F.col("received_at").alias("_prior_at"),
                                 *[F.col(k).alias(f"_prior_{k}") for k in ROUTE_KEYS])
        else:
            prior = spark.createDataFrame(
                [], "file_name string, line_no bigint, _prior_at timestamp_ntz, "
                + ", ".join(f"_prior_{k} bigint" for k in ROUTE_KEYS))
        shared_dir(spark)
        newer = parsed.join(prior, LINE, "left").where(
            F.col("_prior_at").isNull() | (F.col("received_at") > F.col("_prior_at"))).checkpoint()
        newer.select(*LINE, *ROUTE_KEYS, "received_at").write.mode("errorifexists").parquet(
            new_attempt(f"{self.root}/lines/batch={batch_id}"))
        added = newer.select(*ROUTE_KEYS, F.lit(1).alias("_d"))
        removed = newer.where(F.col("_prior_at").isNotNull()).select(
            *[F.col(f"_prior_{k}").alias(k) for k in ROUTE_KEYS], F.lit(-1).alias("_d"))
        added.unionByName(removed).groupBy(*ROUTE_KEYS).agg(
            F.sum("_d").cast("bigint").alias("_rows")
        ).write.mode("errorifexists").parquet(new_attempt(f"{self.root}/deltas/batch={batch_id}"))

    def result(self, spark: SparkSession) -> DataFrame:
        deltas = read_batches(spark, f"{self.root}/deltas").select(*ROUTE_KEYS, "_rows")
        triples = triple_counts(self.stored_routes).unionByName(deltas)
        totals = triples.groupBy(*ROUTE_KEYS).agg(F.sum("_rows").cast("bigint").alias("_rows"))
        return anomaly_summary_of_triples(
            totals.where(F.col("_rows") > 0), self.airports, self.airlines)


def hourly_arrivals(stream: DataFrame, watermark: str = "1 day") -> DataFrame:
    """Delivered lines per hour of file stamp; lines whose stamp is older than the
    watermark behind the latest stamp seen are dropped."""
    stamped = stream.withColumn("stamp", file_stamp(F.col("file_name")).cast("timestamp"))
    deduped = stamped.withWatermark("stamp", watermark).dropDuplicatesWithinWatermark(
        ["file_name", "line_no", "received_at"])
    return deduped.groupBy(F.window("stamp", "1 hour")).agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"))


@dataclass
class WindowUpserts:
    """Write each batch's updated window counts; the latest per window is current."""

    root: str

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch.select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "lines",
        ).write.mode("errorifexists").parquet(new_attempt(f"{self.root}/windows/batch={batch_id}"))

    def result(self, spark: SparkSession) -> DataFrame:
        rows = read_batches(spark, f"{self.root}/windows")
        if rows is None:
            return spark.createDataFrame(
                [], "window_start timestamp, window_end timestamp, lines bigint")
        latest = rows.groupBy("window_start", "window_end").agg(
            F.max(F.struct("batch", "lines")).alias("_v"))
        return latest.select("window_start", "window_end", F.col("_v.lines").alias("lines"))


def run_windowed(stream: DataFrame, sink: WindowUpserts, checkpoint: str) -> None:
    query = (
        stream.writeStream.outputMode("update").foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
