"""The anomaly summary, its chart series, audits and table counts."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators import summary as S
from airlint.operators.checks import incomplete, orphans
from airlint.operators.history import stamp
from airlint.operators.keys import enforce_foreign_keys
from airlint.plans.checks import duplicate_routes
from airlint.plans.common import ROUTE_KEYS, network
from airlint.plans.ranking import outlier_airports
from airlint.sources.tables import read_table

# The fixed run instant of the reproducible registered jobs.
RUN_INSTANT = datetime(2025, 1, 15, 12, 0, 0, tzinfo=timezone.utc)


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the sizes of the five basic checks (duplicates count groups)."""
    n = network(spark, data_dir)
    return S.anomaly_counts(n.routes, n.airports, n.airlines)


ANOMALY_COUNTS_SQL = """
SELECT
  (SELECT COUNT(*) FROM routes r WHERE NOT EXISTS
     (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Source_airport_ID)) AS missing_source_airports,
  (SELECT COUNT(*) FROM routes r WHERE NOT EXISTS
     (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Destination_airport_ID))
     AS missing_destination_airports,
  (SELECT COUNT(*) FROM routes r WHERE NOT EXISTS
     (SELECT 1 FROM airlines a WHERE a.Airline_ID = r.Airline_ID)) AS missing_airlines,
  (SELECT COUNT(*) FROM (SELECT 1 FROM routes GROUP BY Airline_ID, Source_airport_ID,
     Destination_airport_ID HAVING COUNT(*) > 1) d) AS duplicate_routes,
  (SELECT COUNT(*) FROM routes WHERE Airline_ID IS NULL OR Source_airport_ID IS NULL
     OR Destination_airport_ID IS NULL) AS incomplete_routes
"""


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six (Anomaly_Type, Count) rows in report order, zeros kept."""
    n = network(spark, data_dir)
    return S.anomaly_summary(n.routes, n.airports, n.airlines)


def _summary_sql(counts_sql: str, outliers_sql: str) -> str:
    return f"""
WITH c AS ({counts_sql}), o AS (SELECT COUNT(*) AS n FROM ({outliers_sql}) x)
SELECT * FROM (VALUES
  ('missing_source_airports', (SELECT missing_source_airports FROM c)),
  ('missing_destination_airports', (SELECT missing_destination_airports FROM c)),
  ('missing_airlines', (SELECT missing_airlines FROM c)),
  ('duplicate_routes', (SELECT duplicate_routes FROM c)),
  ('incomplete_routes', (SELECT incomplete_routes FROM c)),
  ('outlier_airports', (SELECT n FROM o))) t(Anomaly_Type, Count)
"""


def _outlier_sql(where: str = "") -> str:
    return f"""
WITH c AS (SELECT Source_airport_ID, COUNT(*) AS x FROM routes {where} GROUP BY 1),
st AS (SELECT COUNT(*)::HUGEINT AS n, COALESCE(SUM(x), 0)::HUGEINT AS s,
              COALESCE(SUM(x::HUGEINT * x), 0)::HUGEINT AS q FROM c)
SELECT Source_airport_ID FROM c, st WHERE (n * x - s) * (n * x - s) > 4 * (n * q - s * s)
"""


ANOMALY_SUMMARY_SQL = _summary_sql(ANOMALY_COUNTS_SQL, _outlier_sql())


def anomaly_summary_enforced(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six-row summary over the routes that foreign-key enforcement would keep."""
    n = network(spark, data_dir)
    kept = enforce_foreign_keys(n.routes.select(*ROUTE_KEYS), n.airports, n.airlines).accepted
    return S.anomaly_summary(kept, n.airports, n.airlines)


_KEPT_ROUTES = """
(SELECT * FROM routes r
 WHERE (r.Airline_ID IS NULL OR r.Airline_ID IN (SELECT Airline_ID FROM airlines))
   AND (r.Source_airport_ID IS NULL OR r.Source_airport_ID IN (SELECT Airport_ID FROM airports))
   AND (r.Destination_airport_ID IS NULL
        OR r.Destination_airport_ID IN (SELECT Airport_ID FROM airports)))
"""

ANOMALY_SUMMARY_ENFORCED_SQL = "WITH kept AS " + _KEPT_ROUTES + _summary_sql(
    ANOMALY_COUNTS_SQL.replace("FROM routes", "FROM kept"),
    _outlier_sql().replace("FROM routes", "FROM kept"),
).replace("WITH c AS", ", c AS", 1)


def summary_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six counts in ascending order with an explicit position, for a bar chart."""
    return S.summary_series(anomaly_summary(spark, data_dir))


SUMMARY_SERIES_SQL = f"""
SELECT ROW_NUMBER() OVER (ORDER BY Count ASC NULLS LAST, Anomaly_Type) AS position,
       Anomaly_Type, Count
FROM ({ANOMALY_SUMMARY_SQL}) s
"""


def check_consistency_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each summary count beside the row count of its detail result, computed separately,
    and the number of incomplete routes outside all three orphan results."""
    n = network(spark, data_dir)
    summary = S.anomaly_summary(n.routes, n.airports, n.airlines)
    missing = {
        "missing_source_airports": orphans(n.routes, n.airports, "Source_airport_ID", "Airport_ID"),
        "missing_destination_airports": orphans(
            n.routes, n.airports, "Destination_airport_ID", "Airport_ID"
        ),
        "missing_airlines": orphans(n.routes, n.airlines, "Airline_ID", "Airline_ID"),
    }
    details = {
        **missing,
        "duplicate_routes": duplicate_routes(spark, data_dir),
        "incomplete_routes": incomplete(n.routes, ROUTE_KEYS),
        "outlier_airports": outlier_airports(spark, data_dir),
    }
    sizes = S.table_counts(details).withColumnRenamed("table", "Anomaly_Type")
    in_orphans = None
    for df in missing.values():
        ids = df.select("Route_ID")
        in_orphans = ids if in_orphans is None else in_orphans.unionByName(ids)
    outside = (
        incomplete(n.routes, ROUTE_KEYS)
        .select("Route_ID")
        .join(in_orphans.distinct(), "Route_ID", "left_anti")
        .agg(F.count(F.lit(1)).cast("bigint"))
        .scalar()
    )
    return summary.join(sizes, "Anomaly_Type").select(
        "Anomaly_Type",
        F.col("Count").alias("summary_count"),
        F.col("rows").alias("detail_rows"),
        (F.col("Count") == F.col("rows")).alias("matches"),
        outside.alias("incomplete_outside"),
    )


def load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total rows now held in each stored table, repeats included."""
    return S.table_counts(
        {t: read_table(spark, data_dir, t) for t in ("airports", "airlines", "routes")}
    )


LOAD_COUNTS_SQL = """
SELECT 'airports' AS "table", COUNT(*) AS rows FROM airports
UNION ALL SELECT 'airlines', COUNT(*) FROM airlines
UNION ALL SELECT 'routes', COUNT(*) FROM routes
"""


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current summary stamped with one run instant and run ID."""
    return stamp(anomaly_summary(spark, data_dir), RUN_INSTANT)


STAMP_RUN_SQL = f"""
SELECT Anomaly_Type, Count, '2025-01-15 12:00:00' AS Run_Timestamp,
       '20250115T120000Z' AS Run_ID
FROM ({ANOMALY_SUMMARY_SQL}) s
"""


def _detail_sizes_sql() -> str:
    from airlint.plans import checks as K
    from airlint.plans import ranking as R

    details = {
        "missing_source_airports": K.MISSING_SOURCE_AIRPORTS_SQL,
        "missing_destination_airports": K.MISSING_DESTINATION_AIRPORTS_SQL,
        "missing_airlines": K.MISSING_AIRLINES_SQL,
        "duplicate_routes": K.DUPLICATE_ROUTES_SQL,
        "incomplete_routes": K.INCOMPLETE_ROUTES_SQL,
        "outlier_airports": R.OUTLIER_AIRPORTS_SQL,
    }
    return " UNION ALL ".join(
        f"SELECT '{name}' AS t, (SELECT COUNT(*) FROM ({sql}) x) AS n"
        for name, sql in details.items()
    )


CHECK_CONSISTENCY_AUDIT_SQL = f"""
WITH s AS ({ANOMALY_SUMMARY_SQL}), d AS ({_detail_sizes_sql()}),
o AS (
  SELECT COUNT(*) AS n FROM routes r
  WHERE (r.Airline_ID IS NULL OR r.Source_airport_ID IS NULL OR r.Destination_airport_ID IS NULL)
    AND EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Source_airport_ID)
    AND EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Destination_airport_ID)
    AND EXISTS (SELECT 1 FROM airlines a WHERE a.Airline_ID = r.Airline_ID))
SELECT s.Anomaly_Type, s.Count AS summary_count, d.n AS detail_rows, s.Count = d.n AS matches,
       (SELECT n FROM o) AS incomplete_outside
FROM s JOIN d ON d.t = s.Anomaly_Type
"""
