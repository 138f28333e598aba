"""Scans of the delivery feeds, key enforcement on parsed rows, and feed monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.functions.parse import parse_whole_int
from airlint.operators import feeds as FD
from airlint.operators.keys import (
    KeyedLoad,
    assign_ids,
    enforce_foreign_keys,
    enforce_primary_key,
    max_id,
)
from airlint.schemas import AIRLINES, AIRPORTS, FEEDS, ROUTES, TABLES
from airlint.sources.feeds import scan_raw, scan_typed, typed_columns
from airlint.session import shared_dir
from airlint.sources.tables import read_table

FEED_LABELS = {"airport_feed": "airports", "airline_feed": "airlines", "route_feed": "routes"}


def feed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return read_table(spark, data_dir, FEEDS[table])


def parsed(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Typed rows of the latest delivery of every line of ``table``'s feed."""
    return scan_typed(feed(spark, data_dir, table), table)


def scan_typed_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered airport lines as typed airports rows, flagging wrong field counts."""
    return parsed(spark, data_dir, "airports").select(*typed_columns("airports"))


def scan_typed_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered airline lines as typed airlines rows, flagging wrong field counts."""
    return parsed(spark, data_dir, "airlines").select(*typed_columns("airlines"))


def scan_typed_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered route lines as typed routes rows without Route_ID, flagging malformed lines."""
    return parsed(spark, data_dir, "routes").select(*typed_columns("routes"))


def scan_raw_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered route lines as nine text fields by position; only null tokens become null."""
    return scan_raw(feed(spark, data_dir, "routes"), "routes")


def coerce_numeric_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three route ID fields of raw lines as whole numbers, anything unparseable null."""
    raw = scan_raw_routes(spark, data_dir)
    ids = ["Airline_ID", "Source_airport_ID", "Destination_airport_ID"]
    return raw.select("file_name", "line_no", *[parse_whole_int(F.col(c)).alias(c) for c in ids])


def malformed_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lines of all three feeds with a wrong field count or an unusable key."""
    out = None
    for table in ("airports", "airlines", "routes"):
        spec = TABLES[table]
        key = None if spec.generated_key else spec.key
        bad = FD.bad_lines(parsed(spark, data_dir, table), table, key, len(spec.file_columns))
        out = bad if out is None else out.unionByName(bad)
    return out


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per delivered file: deliveries, lines, repeats, malformed lines and arrival delay."""
    out = None
    for table in ("airports", "airlines", "routes"):
        raw = feed(spark, data_dir, table)
        part = FD.file_summary(raw, scan_typed(raw, table), table)
        out = part if out is None else out.unionByName(part)
    return out


def changed_redeliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines whose text changed when their file was delivered again."""
    out = None
    for table in ("airports", "airlines", "routes"):
        part = FD.changed_lines(feed(spark, data_dir, table), table)
        out = part if out is None else out.unionByName(part)
    return out


LATE_AFTER_SECONDS = 86_400


def late_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files whose first delivery came more than a day after the stamp in their name."""
    summary = feed_file_summary(spark, data_dir)
    return summary.where(F.col("delay_seconds") > LATE_AFTER_SECONDS).select(
        "feed", "file_name", "first_received", "delay_seconds"
    )


def _feeds_sql(body: str) -> str:
    return " UNION ALL ".join(
        body.replace("{feed}", f).replace("{label}", lab) for f, lab in FEED_LABELS.items()
    )


CHANGED_REDELIVERIES_SQL = _feeds_sql("""
SELECT '{label}' AS feed, file_name, line_no,
       arg_min(line, received_at) AS first_line, arg_max(line, received_at) AS last_line,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM {feed} GROUP BY file_name, line_no HAVING COUNT(DISTINCT line) > 1
""")

LATE_FEED_FILES_SQL = f"""
WITH firsts AS ({_feeds_sql("""
SELECT '{label}' AS feed, file_name, min(received_at) AS first_received
FROM {feed} GROUP BY file_name
""")}),
delays AS (
  SELECT feed, file_name, first_received,
         CAST(floor((epoch_us(first_received) - epoch_us(strptime(
           regexp_extract(file_name, '_([0-9]{{8}}_[0-9]{{6}})', 1), '%Y%m%d_%H%M%S'))) / 1000000)
           AS BIGINT) AS delay_seconds
  FROM firsts)
SELECT * FROM delays WHERE delay_seconds > {LATE_AFTER_SECONDS}
"""


def _enforced_parents(spark: SparkSession, data_dir: str, table: str) -> KeyedLoad:
    spec = TABLES[table]
    return enforce_primary_key(parsed(spark, data_dir, table), spec.key,
                               read_table(spark, data_dir, table))


def enforce_primary_key_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed airports that may be appended: one per new non-null key, first in
    file order, never overriding a stored airport."""
    acc = _enforced_parents(spark, data_dir, "airports").accepted
    return acc.select(*AIRPORTS.names, "file_name", "line_no")


def enforce_primary_key_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed airlines that may be appended under the primary key."""
    acc = _enforced_parents(spark, data_dir, "airlines").accepted
    return acc.select(*AIRLINES.names, "file_name", "line_no")


def airport_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed airports refused by the primary key, with the reason and the winner."""
    rej = _enforced_parents(spark, data_dir, "airports").rejected
    return rej.select("file_name", "line_no", "Airport_ID", "reason", "winner_file", "winner_line")


def airline_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed airlines refused by the primary key, with the reason and the winner."""
    rej = _enforced_parents(spark, data_dir, "airlines").rejected
    return rej.select("file_name", "line_no", "Airline_ID", "reason", "winner_file", "winner_line")


ROUTE_FILE_COLUMNS = [c.name for c in ROUTES.file_columns]


def route_enforcement(spark: SparkSession, data_dir: str) -> KeyedLoad:
    """Parsed feed routes split by the foreign keys against stored plus accepted parents."""
    airports = read_table(spark, data_dir, "airports").select("Airport_ID").unionByName(
        enforce_primary_key_airports(spark, data_dir).select("Airport_ID")
    )
    airlines = read_table(spark, data_dir, "airlines").select("Airline_ID").unionByName(
        enforce_primary_key_airlines(spark, data_dir).select("Airline_ID")
    )
    # The parsed lines are read by both passes of the key check, so they are parsed
    # once and kept in the shared checkpoint folder.
    shared_dir(spark)
    routes = parsed(spark, data_dir, "routes").select(
        "file_name", "line_no", *ROUTE_FILE_COLUMNS).checkpoint(eager=True)
    return enforce_foreign_keys(routes, airports, airlines)


def enforce_foreign_keys_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed routes whose three references are each null or have a parent."""
    return route_enforcement(spark, data_dir).accepted.select(
        "file_name", "line_no", *ROUTE_FILE_COLUMNS
    )


def rejected_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed feed routes refused by the foreign keys, flagging each failed reference."""
    return route_enforcement(spark, data_dir).rejected.select(
        "file_name", "line_no", *ROUTE_FILE_COLUMNS, "bad_airline", "bad_source", "bad_destination"
    )


def assign_route_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate Route_IDs for accepted feed routes, continuing after the stored maximum."""
    accepted = enforce_foreign_keys_routes(spark, data_dir).select("file_name", "line_no")
    after = max_id(read_table(spark, data_dir, "routes"), "Route_ID")
    return assign_ids(accepted, "Route_ID", after).select("Route_ID", "file_name", "line_no")


def _merge(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    from airlint.session import new_run_dir
    from airlint.sources.tables import TableSet

    tables = TableSet.from_snapshot(spark, data_dir, new_run_dir(spark, f"merge_{table}"), [table])
    accepted = _enforced_parents(spark, data_dir, table).accepted
    tables.append(table, accepted.select(*TABLES[table].names), "merge")
    return tables.read(table)


def merge_airports_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored airports unchanged plus the feed airports the primary key admits, written
    as a new batch of the airports table."""
    return _merge(spark, data_dir, "airports")


def merge_airlines_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored airlines unchanged plus the feed airlines the primary key admits."""
    return _merge(spark, data_dir, "airlines")
