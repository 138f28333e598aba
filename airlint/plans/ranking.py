"""Route counts per airport and airline, sigma outliers and airline rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators.stats import (
    group_counts,
    rank_by_count,
    sigma_outliers,
    top_by_count,
    with_global_stats,
)
from airlint.plans.common import network, rounded

STATS = ["avg_routes", "std_routes"]


def routes_per_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes leaving each source airport ID, null one group, repeats included."""
    return group_counts(network(spark, data_dir).routes, "Source_airport_ID", "total_routes")


def routes_per_airline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes flown by each airline ID, null one group, repeats included."""
    return group_counts(network(spark, data_dir).routes, "Airline_ID", "route_count")


ROUTES_PER_AIRPORT_SQL = """
SELECT Source_airport_ID, COUNT(*) AS total_routes FROM routes GROUP BY Source_airport_ID
"""

ROUTES_PER_AIRLINE_SQL = """
SELECT Airline_ID, COUNT(*) AS route_count FROM routes GROUP BY Airline_ID
"""


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each source airport's route count with the mean and population deviation of all."""
    counts = group_counts(network(spark, data_dir).routes, "Source_airport_ID", "total_routes")
    return rounded(with_global_stats(counts, "total_routes").drop("_n", "_s", "_q"), STATS)


def _sigma_sql(key: str, value: str, where: str = "") -> str:
    return f"""
WITH c AS (SELECT {key}, COUNT(*) AS {value} FROM routes {where} GROUP BY {key}),
st AS (SELECT COUNT(*)::HUGEINT AS n, COALESCE(SUM({value}), 0)::HUGEINT AS s,
              COALESCE(SUM({value}::HUGEINT * {value}), 0)::HUGEINT AS q FROM c)
SELECT {key}, {value},
       round(s::DOUBLE / n::DOUBLE, 6) AS avg_routes,
       round(sqrt((n * q - s * s)::DOUBLE) / n::DOUBLE, 6) AS std_routes
FROM c, st
WHERE (n * {value} - s) * (n * {value} - s) > 4 * (n * q - s * s)
"""


ROUTE_STATS_SQL = """
WITH c AS (SELECT Source_airport_ID, COUNT(*) AS total_routes FROM routes GROUP BY 1),
st AS (SELECT COUNT(*)::HUGEINT AS n, SUM(total_routes)::HUGEINT AS s,
              SUM(total_routes::HUGEINT * total_routes)::HUGEINT AS q FROM c)
SELECT Source_airport_ID, total_routes,
       round(s::DOUBLE / n::DOUBLE, 6) AS avg_routes,
       round(sqrt((n * q - s * s)::DOUBLE) / n::DOUBLE, 6) AS std_routes
FROM c, st
"""


def _outliers(df: DataFrame, key: str, value: str, null_keys: str = "keep") -> DataFrame:
    counts = group_counts(df, key, value, null_keys)
    return rounded(sigma_outliers(counts, value), STATS)


def outlier_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source airports (null one group) with a route count over two deviations from the mean."""
    return _outliers(network(spark, data_dir).routes, "Source_airport_ID", "total_routes")


def outlier_airports_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """As outlier_airports, leaving out routes whose source airport ID is null."""
    return _outliers(
        network(spark, data_dir).routes, "Source_airport_ID", "total_routes", null_keys="drop"
    )


def outlier_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines (null one group) whose route count is over two deviations from the mean."""
    return _outliers(network(spark, data_dir).routes, "Airline_ID", "route_count")


def outlier_destination_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Destination airports (null one group) with unusual counts of arriving routes."""
    return _outliers(network(spark, data_dir).routes, "Destination_airport_ID", "total_routes")


def outlier_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: the number of source airports flagged by outlier_airports."""
    flagged = outlier_airports(spark, data_dir)
    return flagged.agg(F.count(F.lit(1)).cast("bigint").alias("outlier_airports"))


OUTLIER_AIRPORTS_SQL = _sigma_sql("Source_airport_ID", "total_routes")
OUTLIER_AIRPORTS_DROP_NULLS_SQL = _sigma_sql(
    "Source_airport_ID", "total_routes", "WHERE Source_airport_ID IS NOT NULL"
)
OUTLIER_AIRLINES_SQL = _sigma_sql("Airline_ID", "route_count")
OUTLIER_DESTINATION_AIRPORTS_SQL = _sigma_sql("Destination_airport_ID", "total_routes")
OUTLIER_COUNT_SQL = f"SELECT COUNT(*) AS outlier_airports FROM ({OUTLIER_AIRPORTS_SQL}) o"


def airline_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every airline ID (null included) by route count, ties sharing a rank with gaps."""
    counts = group_counts(network(spark, data_dir).routes, "Airline_ID", "route_count")
    return rank_by_count(counts, "route_count", "airline_rank").select(
        "Airline_ID", "route_count", "airline_rank"
    )


def airline_rank_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airlines by route count without gaps, leaving out routes without an airline ID."""
    counts = group_counts(
        network(spark, data_dir).routes, "Airline_ID", "route_count", null_keys="drop"
    )
    return rank_by_count(counts, "route_count", "airline_rank", method="dense").select(
        "Airline_ID", "route_count", "airline_rank"
    )


AIRLINE_RANK_SQL = """
SELECT Airline_ID, COUNT(*) AS route_count,
       RANK() OVER (ORDER BY COUNT(*) DESC) AS airline_rank
FROM routes GROUP BY Airline_ID
"""

AIRLINE_RANK_DENSE_SQL = """
SELECT Airline_ID, COUNT(*) AS route_count,
       DENSE_RANK() OVER (ORDER BY COUNT(*) DESC) AS airline_rank
FROM routes WHERE Airline_ID IS NOT NULL GROUP BY Airline_ID
"""


def top_airlines_of(routes: DataFrame, method: str = "rank") -> DataFrame:
    null_keys = "keep" if method == "rank" else "drop"
    counts = group_counts(routes, "Airline_ID", "route_count", null_keys)
    return top_by_count(counts, "Airline_ID", "route_count", "airline_rank", 10, method)


def top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airline IDs with most routes and their gapped ranks; ties at the cut by ID."""
    return top_airlines_of(network(spark, data_dir).routes)


def top_airlines_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten airlines with most routes under dense ranking, null airline left out."""
    return top_airlines_of(network(spark, data_dir).routes, "dense")


def chart_series(top: DataFrame) -> DataFrame:
    """Top airlines as chart data: the ID as plain decimal text and the count (0 if null)."""
    return top.select(
        F.col("Airline_ID").cast("bigint").cast("string").alias("label"),
        F.coalesce(F.col("route_count"), F.lit(0)).cast("bigint").alias("value"),
    )


def top_airlines_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten airline list as (label, value) chart data."""
    return chart_series(top_airlines(spark, data_dir))


TOP_AIRLINES_SQL = f"""
SELECT * FROM ({AIRLINE_RANK_SQL}) r
ORDER BY route_count DESC, Airline_ID ASC NULLS LAST LIMIT 10
"""

TOP_AIRLINES_DENSE_SQL = f"""
SELECT * FROM ({AIRLINE_RANK_DENSE_SQL}) r
ORDER BY route_count DESC, Airline_ID ASC LIMIT 10
"""

TOP_AIRLINES_SERIES_SQL = f"""
SELECT CAST(Airline_ID AS VARCHAR) AS label, COALESCE(route_count, 0) AS value
FROM ({TOP_AIRLINES_SQL}) t
"""
