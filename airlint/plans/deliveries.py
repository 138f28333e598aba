"""Loads that go on where earlier sessions stopped: month by month, and into catalog tables."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators.checks import duplicates
from airlint.operators.history import run_stamp, stamp
from airlint.operators.stats import stored
from airlint.operators.summary import GrowingSummary, anomaly_summary
from airlint.plans.checks import FLAG_COLUMNS, check_flags
from airlint.plans.common import ROUTE_KEYS, Network, network
from airlint.plans.history import HISTORY
from airlint.plans.jobs import basic_check_builders, results_dir, run_checks, window_check_builders
from airlint.plans.loading import STEPS, _feeds, deliveries_id, load_feeds
from airlint.schemas import ANOMALY_TYPES, TABLES, create_tables
from airlint.session import lasting_dir
from airlint.sources.attempts import publish
from airlint.sources.tables import TableSet, read_table


def months_of(feeds: dict[str, DataFrame | None]) -> list[datetime]:
    """The first instant of each month in which any feed received rows, in order."""
    found = set()
    for feed in feeds.values():
        if feed is not None:
            month = F.trunc(F.col("received_at").cast("date"), "month")
            found |= {r.month for r in feed.select(month.alias("month")).distinct().collect()}
    return [datetime(m.year, m.month, 1) for m in sorted(found)]


class StoredSummary:
    """The summary of the stored tables each time it is asked for. It counts only the routes added since the last time."""

    def __init__(self) -> None:
        self._counts: GrowingSummary | None = None
        self._seen: set[str] = set()

    def of(self, tables: TableSet) -> DataFrame:
        batches = dict(tables.batches.get("routes", {}))
        if self._counts is None:
            self._counts = GrowingSummary(tables.read("routes"))
        else:
            for path in sorted(set(batches.values()) - self._seen):
                self._counts.add(tables.spark.read.parquet(path))
        self._seen = set(batches.values())
        return self._counts.summary(tables.read("airports"), tables.read("airlines"))

    def close(self) -> None:
        if self._counts is not None:
            self._counts.close()


def load_month(tables: TableSet, feeds: dict[str, DataFrame | None], month: datetime, stored_summary: StoredSummary | None = None) -> None:
    """Load the lines first received in a month, check all that is stored by then and log the summary.

    Lines that were delivered in an earlier month are skipped. The log entry is written last, so a
    month that was interrupted is gone on with, and a month that is logged is done.
    """
    spark = tables.spark
    end = datetime(month.year + month.month // 12, month.month % 12 + 1, 1)
    batch = f"run-{run_stamp(end)[1]}"
    if batch in tables.batches.get(HISTORY, {}):
        return
    received = F.col("received_at")
    inside = (received >= F.lit(month).cast("timestamp_ntz")) & (received < F.lit(end).cast("timestamp_ntz"))
    delivered = {table: feed and feed.where(inside) for table, feed in feeds.items()}
    load = load_feeds(spark, tables, delivered, f"{month:%Y-%m}", only_new=True)
    failed = [s["error"] for s in load.steps if s["status"] == "failed"]
    if failed:
        raise RuntimeError(f"{month:%Y-%m} isn't logged, since a table failed to load: {failed[0]}")
    if stored_summary:
        summary = stored_summary.of(tables)
    else:
        summary = anomaly_summary(*(tables.read(t) for t in ("routes", "airports", "airlines")))
    tables.append(HISTORY, stamp(summary, end.replace(tzinfo=timezone.utc)), batch)


def replay_monthly_deliveries(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Load the delivered files month by month and return the summary logged after each month.

    ``store`` is the folder that keeps the loaded tables, refused lines and the history; by
    default one that lasts beyond the session. Months that are done there are not loaded again.
    """
    store = store or lasting_dir(spark, "monthly_deliveries", data_dir)
    tables = TableSet.open(spark, store, [*STEPS, HISTORY], data_dir)
    feeds = _feeds(spark, data_dir)
    months = months_of(feeds)
    summary = StoredSummary()
    try:
        for month in months:
            load_month(tables, feeds, month, summary)
    finally:
        summary.close()
    return spark.read.parquet(*tables.batches[HISTORY].values()) if months else tables.read(HISTORY).limit(0)


def load_into_catalog(spark: SparkSession, data_dir: str, namespace: str, location: str) -> None:
    """Create the three tables where absent, fill them with the stored rows, and add what was delivered since the last load.

    The tables keep their rows in ``location``, so a session that creates them there again finds them filled.
    """
    create_tables(spark, namespace, f"{location}/tables")
    tables = TableSet.open(spark, f"{location}/loads", list(STEPS), data_dir)
    feeds = _feeds(spark, data_dir)
    load = deliveries_id(feeds)
    load_feeds(spark, tables, feeds, load, only_new=True)
    for table in STEPS:
        folder = f"{location}/tables/{table}"
        publish(spark, read_table(spark, data_dir, table), folder, "stored")
        for batch, path in tables.batches.get(table, {}).items():
            publish(spark, spark.read.parquet(path), folder, batch)
        spark.catalog.refreshTable(f"`{namespace}`.`{table}`")


def load_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the delivered files into catalog tables and describe each column as a later session finds it.

    The tables are airports, airlines and routes in a database of their own for each data folder.
    """
    location = lasting_dir(spark, "catalog", data_dir)
    namespace = f"airlint_{location.rsplit('/', 1)[-1]}"
    load_into_catalog(spark, data_dir, namespace, location)
    parts = []
    for table in TABLES:
        stored = spark.table(f"`{namespace}`.`{table}`")
        columns = [F.struct(F.lit(i).cast("long").alias("position"), F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                            F.count(f.name).alias("filled")) for i, f in enumerate(stored.schema, 1)]
        parts.append(stored.agg(F.count("*").alias("rows"), F.array(*columns).alias("columns")).select(F.lit(table).alias("table"), "rows", F.inline("columns")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select("table", "position", "column", "type", "rows", "filled")


def findings_changed_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The findings of routes that only the checks before, or only those after, loading the delivered files have.

    The results of both runs are published by the name of the check.
    """
    tables = TableSet.open(spark, lasting_dir(spark, "findings", data_dir), list(STEPS), data_dir)
    feeds = _feeds(spark, data_dir)

    def checked(n: Network, change: str) -> DataFrame:
        # Grouping the routes by triple moves most of them, so the check and the flags share its result.
        repeated = stored(duplicates(n.routes, ROUTE_KEYS))
        builders = {**basic_check_builders(n), **window_check_builders(n), "duplicate_routes": lambda: repeated}
        run_checks(spark, builders, results_dir(spark, data_dir))
        flags = [F.when(F.col(c), F.lit(name)) for name, c in zip(ANOMALY_TYPES, FLAG_COLUMNS)]
        return check_flags(n.routes, n.airports, n.airlines, repeated).select(
            "Route_ID", F.explode(F.array_compact(F.array(*flags))).alias("check"), F.lit(change).alias("change"))

    before = checked(network(spark, data_dir), "fixed")
    load_feeds(spark, tables, feeds, deliveries_id(feeds), only_new=True)
    after = checked(Network(*(tables.read(t) for t in ("routes", "airports", "airlines"))), "new")
    once = before.unionByName(after).groupBy("Route_ID", "check").agg(F.count("*").alias("n"), F.first("change").alias("change"))
    return once.where("n = 1").drop("n")
