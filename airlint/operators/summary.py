"""The six-row anomaly summary and the counts behind it.

All six counts come from one scan of routes. Routes are first reduced to counts
per (airline, source, destination) triple, a grouped aggregate that Spark
combines map-side, so hot triples and hot airports shrink to one row per
partition before any shuffle. The triples are then reduced to tallies, one row
per airline, source and destination, which are stored. Parents are compared
with those few rows, and the outlier test reads its counts from them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlint.operators.checks import any_null
from airlint.operators.stats import sigma_outliers, stored
from airlint.schemas import ANOMALY_TYPES

ROUTE_KEYS = ["Airline_ID", "Source_airport_ID", "Destination_airport_ID"]


def triple_counts(routes: DataFrame) -> DataFrame:
    return routes.groupBy(*ROUTE_KEYS).agg(F.count(F.lit(1)).cast("bigint").alias("_rows"))


def tallies(triples: DataFrame, repeated: Column) -> DataFrame:
    """Routes per key (``ref``, ``key``, ``routes``) from route counts per triple (column ``_rows``).

    ``ref`` is the key's place in ``ROUTE_KEYS``; a null key has a row of its own. The rows of the
    airlines also count their triples that are ``repeated`` and their ``incomplete`` routes. All
    columns can be added up over batches of routes.
    """
    incomplete = F.when(any_null(ROUTE_KEYS), F.col("_rows")).otherwise(0)
    none = F.lit(0).cast("bigint")
    kept = [(F.when(repeated, 1).otherwise(0), incomplete), (none, none), (none, none)]
    entries = [
        F.struct(F.lit(i).alias("ref"), F.col(k).cast("bigint").alias("key"), F.col("_rows").alias("routes"),
                 again.cast("bigint").alias("repeated"), missing.cast("bigint").alias("incomplete"))
        for i, (k, (again, missing)) in enumerate(zip(ROUTE_KEYS, kept))
    ]
    return add_up(triples.select(F.inline(F.array(*entries))))


def add_up(parts: DataFrame) -> DataFrame:
    """One row per key from tallies of several batches."""
    return parts.groupBy("ref", "key").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("routes", "repeated", "incomplete")])


def _repeated(null_keys: str) -> Column:
    more = F.col("_rows") > 1
    return more & ~any_null(ROUTE_KEYS) if null_keys == "drop" else more


def anomaly_counts(
    routes: DataFrame,
    airports: DataFrame,
    airlines: DataFrame,
    duplicate_null_keys: str = "keep",
) -> DataFrame:
    """One row: rows of each orphan check and of incomplete routes, and the number of
    duplicate groups. Empty results count 0."""
    return counts_of_tallies(tallies(triple_counts(routes), _repeated(duplicate_null_keys)), airports, airlines)


def counts_of_tallies(found: DataFrame, airports: DataFrame, airlines: DataFrame) -> DataFrame:
    """The five basic counts. A key is missing when it is null or no parent has it."""
    airport_keys = airports.select(F.explode(F.array(F.lit(1), F.lit(2))).alias("ref"), F.col("Airport_ID").cast("bigint").alias("key"))
    airline_keys = airlines.select(F.lit(0).alias("ref"), F.col("Airline_ID").cast("bigint").alias("key"))
    missing = found.join(airport_keys.unionByName(airline_keys), ["ref", "key"], "left_anti").agg(
        *[F.coalesce(F.sum(F.when(F.col("ref") == i, F.col("routes"))), F.lit(0)).cast("bigint").alias(name)
          for i, name in enumerate(("missing_airlines", "missing_source_airports", "missing_destination_airports"))])
    totals = found.agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ("repeated", "incomplete")])
    return missing.select(
        "missing_source_airports", "missing_destination_airports", "missing_airlines",
        totals.select("repeated").scalar().alias("duplicate_routes"), totals.select("incomplete").scalar().alias("incomplete_routes"))


def outlier_total(per_source: DataFrame) -> DataFrame:
    """One row: the number of source airports (rows of ``per_source``, with column
    ``total_routes``) flagged by the sigma test."""
    flagged = sigma_outliers(per_source, "total_routes")
    return flagged.agg(F.count(F.lit(1)).cast("bigint").alias("outlier_airports"))


def stack_summary(counts: DataFrame, outliers: DataFrame) -> DataFrame:
    """Six (Anomaly_Type, Count) rows in report order from the one-row counts.

    The outlier count is a one-row aggregate read as a scalar subquery, so nothing
    is joined and the six rows come out of one ``stack`` in order.
    """
    wide = counts.withColumn("outlier_airports", outliers.scalar())
    pairs = ", ".join(f"'{t}', `{t}`" for t in ANOMALY_TYPES)
    return wide.select(
        F.expr(f"stack({len(ANOMALY_TYPES)}, {pairs}) AS (Anomaly_Type, Count)")
    ).select("Anomaly_Type", F.col("Count").cast("bigint").alias("Count"))


def summary_of_tallies(found: DataFrame, airports: DataFrame, airlines: DataFrame, null_keys: str = "keep") -> DataFrame:
    """The six-row summary from stored tallies."""
    per_source = found.where("ref = 1").select(F.col("key").alias("Source_airport_ID"), F.col("routes").alias("total_routes"))
    if null_keys == "drop":
        per_source = per_source.where("Source_airport_ID IS NOT NULL")
    return stack_summary(counts_of_tallies(found, airports, airlines), outlier_total(per_source))


def anomaly_summary_of_triples(
    triples: DataFrame, airports: DataFrame, airlines: DataFrame, file_rules: bool = False
) -> DataFrame:
    """The six-row summary from route counts per triple."""
    null_keys = "drop" if file_rules else "keep"
    return summary_of_tallies(stored(tallies(triples, _repeated(null_keys))), airports, airlines, null_keys)


def anomaly_summary(
    routes: DataFrame, airports: DataFrame, airlines: DataFrame, file_rules: bool = False
) -> DataFrame:
    """The six-row summary. ``file_rules`` counts duplicates and outliers without null
    keys, as a summary built straight from delivered files does."""
    return anomaly_summary_of_triples(triple_counts(routes), airports, airlines, file_rules)


class GrowingSummary:
    """The summary of routes that come in batches, without counting the earlier ones again.

    The triples of the first routes are kept in partitions by their keys, so that a later batch is
    sent to them and they stay where they are. ``close`` gives up their space.
    """

    #: Triples in a partition.
    PART = 1_000_000

    def __init__(self, routes: DataFrame):
        parts = max(int(routes.sparkSession.conf.get("spark.sql.shuffle.partitions")), routes.count() // self.PART)
        self._first = _filled(triple_counts(routes)).repartition(parts, *_FILLED).sortWithinPartitions(*_FILLED).persist()
        self._later: DataFrame | None = None
        self._tallies = stored(tallies(_with_nulls(self._first), _repeated("keep")))

    def add(self, routes: DataFrame) -> None:
        """Count a batch of routes. A triple counts as repeated with the batch that repeats it first."""
        new = stored(_filled(triple_counts(routes)))
        joined = new.join(self._first.withColumnRenamed("_rows", "_first").hint("merge"), _FILLED, "left").withColumn("_later", F.lit(0))
        if self._later is not None:
            later = self._later.groupBy(*_FILLED).agg(F.sum("_rows").alias("_later"))
            joined = joined.drop("_later").join(later, _FILLED, "left")
        before = F.coalesce("_first", F.lit(0)) + F.coalesce("_later", F.lit(0))
        added = tallies(_with_nulls(joined), (before <= 1) & (before + F.col("_rows") > 1))
        self._tallies = stored(add_up(self._tallies.unionByName(added)))
        self._later = new if self._later is None else self._later.unionByName(new)

    def summary(self, airports: DataFrame, airlines: DataFrame) -> DataFrame:
        """The six-row summary of all routes so far."""
        return summary_of_tallies(self._tallies, airports, airlines)

    def close(self) -> None:
        self._first.unpersist()


#: Columns that equal each other where triples do, nulls included.
_FILLED = ["_nulls", *ROUTE_KEYS]


def _filled(triples: DataFrame) -> DataFrame:
    """The triples with 0 for null, and ``_nulls`` telling which keys were null."""
    nulls = sum((F.when(F.col(k).isNull(), 1 << i).otherwise(0) for i, k in enumerate(ROUTE_KEYS)), F.lit(0))
    return triples.select(nulls.alias("_nulls"), *[F.coalesce(k, F.lit(0)).alias(k) for k in ROUTE_KEYS], "_rows")


def _with_nulls(filled: DataFrame) -> DataFrame:
    return filled.withColumns({k: F.when(F.col("_nulls").bitwiseAND(1 << i) == 0, F.col(k)) for i, k in enumerate(ROUTE_KEYS)})


def summary_series(summary: DataFrame) -> DataFrame:
    """The summary ordered by ascending Count (ties by type, null last) with a position.

    The summary has six rows, so one ordered window over it is cheap.
    """
    order = Window.orderBy(F.asc_nulls_last("Count"), F.asc("Anomaly_Type"))
    return summary.select(
        F.row_number().over(order).cast("bigint").alias("position"), "Anomaly_Type", "Count"
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """(table, rows) with each table's full row count, labelled and stacked."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table"), "rows"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
