"""Declared schemas of the stored tables, the raw feeds and the run history.

Every reader in the library applies these schemas instead of inferring one, so a
drifting file never changes a column type silently. Text columns carry their
declared maximum length, which the typed feed scan enforces by keeping the first
characters of longer values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import types as T


@dataclass(frozen=True)
class Column:
    name: str
    dtype: T.DataType
    max_chars: int | None = None


@dataclass(frozen=True)
class TableSpec:
    """A stored table: its columns in file order, its key and the foreign keys it holds."""

    name: str
    columns: tuple[Column, ...]
    key: str
    generated_key: bool = False
    foreign_keys: tuple[tuple[str, str, str], ...] = ()

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def file_columns(self) -> tuple[Column, ...]:
        """Columns as they appear in a delivered file (a generated key is not in it)."""
        if self.generated_key:
            return tuple(c for c in self.columns if c.name != self.key)
        return self.columns

    @property
    def struct(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c.name, c.dtype, c.name != self.key) for c in self.columns]
        )

    def ddl(self) -> str:
        return ", ".join(f"`{c.name}` {c.dtype.simpleString()}" for c in self.columns)


ID = T.LongType()
TEXT = T.StringType()
INT = T.IntegerType()

AIRPORTS = TableSpec(
    "airports",
    (
        Column("Airport_ID", ID),
        Column("Name", TEXT, 150),
        Column("City", TEXT, 100),
        Column("Country", TEXT, 100),
        Column("IATA", TEXT, 3),
        Column("ICAO", TEXT, 4),
        Column("Latitude", T.DecimalType(10, 6)),
        Column("Longitude", T.DecimalType(10, 6)),
        Column("Altitude", INT),
        Column("Timezone", T.DecimalType(4, 1)),
        Column("DST", TEXT, 1),
        Column("Tz_database_time_zone", TEXT, 50),
        Column("Type", TEXT, 50),
        Column("Source", TEXT, 100),
    ),
    key="Airport_ID",
)

AIRLINES = TableSpec(
    "airlines",
    (
        Column("Airline_ID", ID),
        Column("Name", TEXT, 100),
        Column("Alias", TEXT, 100),
        Column("IATA", TEXT, 10),
        Column("ICAO", TEXT, 10),
        Column("Callsign", TEXT, 100),
        Column("Country", TEXT, 100),
        Column("Active", TEXT, 1),
    ),
    key="Airline_ID",
)

ROUTES = TableSpec(
    "routes",
    (
        Column("Route_ID", ID),
        Column("Airline", TEXT, 10),
        Column("Airline_ID", ID),
        Column("Source_airport", TEXT, 10),
        Column("Source_airport_ID", ID),
        Column("Destination_airport", TEXT, 10),
        Column("Destination_airport_ID", ID),
        Column("Codeshare", TEXT, 1),
        Column("Stops", INT),
        Column("Equipment", TEXT, 100),
    ),
    key="Route_ID",
    generated_key=True,
    foreign_keys=(
        ("Airline_ID", "airlines", "Airline_ID"),
        ("Source_airport_ID", "airports", "Airport_ID"),
        ("Destination_airport_ID", "airports", "Airport_ID"),
    ),
)

TABLES: dict[str, TableSpec] = {s.name: s for s in (AIRPORTS, AIRLINES, ROUTES)}

# Integer-typed file columns of each table, parsed as whole numbers in the 32-bit range.
INTEGER_COLUMNS = {
    name: [c.name for c in spec.file_columns if isinstance(c.dtype, (T.LongType, T.IntegerType))]
    for name, spec in TABLES.items()
}

# A raw feed: one row per delivered line of a file.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", TEXT, False),
        T.StructField("line_no", ID, False),
        T.StructField("line", TEXT, False),
        T.StructField("received_at", T.TimestampNTZType(), False),
    ]
)

# Feed table name for each stored table.
FEEDS = {"airports": "airport_feed", "airlines": "airline_feed", "routes": "route_feed"}

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("Anomaly_Type", TEXT, False),
        T.StructField("Count", ID, True),
        T.StructField("Run_Timestamp", TEXT, False),
        T.StructField("Run_ID", TEXT, True),
    ]
)

# The six anomaly types of the summary, in report order.
ANOMALY_TYPES = (
    "missing_source_airports",
    "missing_destination_airports",
    "missing_airlines",
    "duplicate_routes",
    "incomplete_routes",
    "outlier_airports",
)

# The five row-level and group-level checks run by the basic check job, in order.
BASIC_CHECKS = ANOMALY_TYPES[:5]


def create_tables(spark: SparkSession, namespace: str, location: str) -> list[str]:
    """Create the namespace and the three stored tables as Parquet tables; safe to repeat.

    Existing tables are left as they are. A table's rows lie in folders below its own, one for
    each load. Returns the qualified table names.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`")
    created = []
    for spec in (AIRPORTS, AIRLINES, ROUTES):
        path = f"{location.rstrip('/')}/{spec.name}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{spec.name}` ({spec.ddl()}) "
            f"USING parquet OPTIONS (recursiveFileLookup 'true') LOCATION '{path}'"
        )
        created.append(f"{namespace}.{spec.name}")
    return created
