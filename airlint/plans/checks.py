"""Row-level and group-level checks of routes against airports and airlines.

Each job reads one data folder and returns its finding table. The SQL constants
state the same results in plain SQL over tables of the same names; the tests run
them on DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators import checks as C
from airlint.operators.keys import flag_unmatched
from airlint.operators.sequence import number_rows
from airlint.operators.stats import group_counts, sigma_outliers
from airlint.plans.common import ROUTE_KEYS, network
from airlint.schemas import ROUTES


def missing_source_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose source airport ID is null or matches no airport."""
    n = network(spark, data_dir)
    return C.orphans(n.routes, n.airports, "Source_airport_ID", "Airport_ID")


def missing_destination_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose destination airport ID is null or matches no airport."""
    n = network(spark, data_dir)
    return C.orphans(n.routes, n.airports, "Destination_airport_ID", "Airport_ID")


def missing_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose airline ID is null or matches no airline; ``Active`` is ignored."""
    n = network(spark, data_dir)
    return C.orphans(n.routes, n.airlines, "Airline_ID", "Airline_ID")


MISSING_SOURCE_AIRPORTS_SQL = """
SELECT r.* FROM routes r
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Source_airport_ID)
"""

MISSING_DESTINATION_AIRPORTS_SQL = """
SELECT r.* FROM routes r
WHERE NOT EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Destination_airport_ID)
"""

MISSING_AIRLINES_SQL = """
SELECT r.* FROM routes r
WHERE NOT EXISTS (SELECT 1 FROM airlines a WHERE a.Airline_ID = r.Airline_ID)
"""


def duplicate_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """(airline, source, destination) ID triples on more than one route; nulls group together."""
    return C.duplicates(network(spark, data_dir).routes, ROUTE_KEYS)


def duplicate_routes_drop_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated triples among routes whose three IDs are all present."""
    return C.duplicates(network(spark, data_dir).routes, ROUTE_KEYS, null_keys="drop")


DUPLICATE_ROUTES_SQL = """
SELECT Airline_ID, Source_airport_ID, Destination_airport_ID, COUNT(*) AS dup_count
FROM routes
GROUP BY Airline_ID, Source_airport_ID, Destination_airport_ID
HAVING COUNT(*) > 1
"""

DUPLICATE_ROUTES_DROP_NULLS_SQL = """
SELECT Airline_ID, Source_airport_ID, Destination_airport_ID, COUNT(*) AS dup_count
FROM routes
WHERE Airline_ID IS NOT NULL AND Source_airport_ID IS NOT NULL
  AND Destination_airport_ID IS NOT NULL
GROUP BY Airline_ID, Source_airport_ID, Destination_airport_ID
HAVING COUNT(*) > 1
"""


def incomplete_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes missing any of their three foreign keys."""
    return C.incomplete(network(spark, data_dir).routes, ROUTE_KEYS)


INCOMPLETE_ROUTES_SQL = """
SELECT * FROM routes
WHERE Airline_ID IS NULL OR Source_airport_ID IS NULL OR Destination_airport_ID IS NULL
"""


def duplicate_route_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route of a repeated triple, with the group size and its place by Route_ID.

    Only rows of repeated triples (a grouped count, combined map-side) are numbered.
    Positions are numbered over range partitions of (triple, Route_ID), so a triple
    repeated on a third of all routes is spread over many tasks.
    """
    routes = network(spark, data_dir).routes.select("Route_ID", *ROUTE_KEYS)
    repeated = C.null_safe_join(
        routes, C.duplicates(routes, ROUTE_KEYS).select(*ROUTE_KEYS), ROUTE_KEYS, "left_semi")
    numbered = number_rows(
        repeated, order=["Route_ID"], groups=ROUTE_KEYS, position="member", group_size="dup_count"
    )
    return numbered.select("Route_ID", *ROUTE_KEYS, "dup_count", "member")


DUPLICATE_ROUTE_MEMBERS_SQL = """
SELECT Route_ID, Airline_ID, Source_airport_ID, Destination_airport_ID,
       COUNT(*) OVER w AS dup_count,
       ROW_NUMBER() OVER (PARTITION BY Airline_ID, Source_airport_ID, Destination_airport_ID
                          ORDER BY Route_ID) AS member
FROM routes
WINDOW w AS (PARTITION BY Airline_ID, Source_airport_ID, Destination_airport_ID)
QUALIFY COUNT(*) OVER w > 1
"""


def check_flags(
    routes: DataFrame, airports: DataFrame, airlines: DataFrame, repeated: DataFrame | None = None
) -> DataFrame:
    """Every route with one boolean per check (including the source-outlier test).

    Unmatched key values of all three references are found in one pass and joined
    back as short lists; the duplicate triples and outlier airports are grouped
    aggregates, so hot keys are combined map-side before any row meets them. The
    join of rows with the repeated triples is split by adaptive execution when one
    triple holds many rows. ``repeated`` gives those triples if they are known already.
    """
    airport_keys = airports.select("Airport_ID")
    flagged = flag_unmatched(
        routes,
        [("Source_airport_ID", airport_keys, "_bs"),
         ("Destination_airport_ID", airport_keys, "_bd"),
         ("Airline_ID", airlines.select("Airline_ID"), "_ba")],
        store=True,
    ).withColumns({
        "missing_source": F.col("Source_airport_ID").isNull() | F.col("_bs"),
        "missing_destination": F.col("Destination_airport_ID").isNull() | F.col("_bd"),
        "missing_airline": F.col("Airline_ID").isNull() | F.col("_ba"),
    }).drop("_bs", "_bd", "_ba")
    dups = C.duplicates(routes, ROUTE_KEYS) if repeated is None else repeated
    dups = dups.select(*ROUTE_KEYS, F.lit(True).alias("duplicate"))
    flagged = C.null_safe_join(flagged, dups, ROUTE_KEYS, "left")
    outliers = sigma_outliers(
        group_counts(routes, "Source_airport_ID", "total_routes"), "total_routes"
    ).select("Source_airport_ID", F.lit(True).alias("outlier_source"))
    flagged = C.null_safe_join(flagged, outliers, ["Source_airport_ID"], "left")
    return flagged.withColumns(
        {
            "duplicate": F.coalesce("duplicate", F.lit(False)),
            "incomplete": C.any_null(ROUTE_KEYS),
            "outlier_source": F.coalesce("outlier_source", F.lit(False)),
        }
    )


FLAG_COLUMNS = [
    "missing_source", "missing_destination", "missing_airline",
    "duplicate", "incomplete", "outlier_source",
]


def route_check_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every route failing at least one check, with one flag per check."""
    n = network(spark, data_dir)
    flagged = check_flags(n.routes, n.airports, n.airlines)
    return flagged.where(
        F.greatest(*[F.col(c) for c in FLAG_COLUMNS])
    ).select("Route_ID", *FLAG_COLUMNS)


_SIGMA_SQL = """
(CAST(n AS HUGEINT) * x - s) * (CAST(n AS HUGEINT) * x - s) > 4 * (CAST(n AS HUGEINT) * q - s * s)
"""

ROUTE_CHECK_FLAGS_SQL = f"""
WITH src AS (SELECT Source_airport_ID, COUNT(*) AS x FROM routes GROUP BY 1),
st AS (SELECT COUNT(*) AS n, SUM(x)::HUGEINT AS s, SUM(x::HUGEINT * x) AS q FROM src),
out AS (SELECT Source_airport_ID FROM src, st WHERE {_SIGMA_SQL}),
dup AS (SELECT Airline_ID, Source_airport_ID, Destination_airport_ID FROM routes
        GROUP BY ALL HAVING COUNT(*) > 1),
f AS (
  SELECT r.Route_ID,
    NOT EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Source_airport_ID) AS missing_source,
    NOT EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Destination_airport_ID)
      AS missing_destination,
    NOT EXISTS (SELECT 1 FROM airlines a WHERE a.Airline_ID = r.Airline_ID) AS missing_airline,
    EXISTS (SELECT 1 FROM dup d WHERE d.Airline_ID IS NOT DISTINCT FROM r.Airline_ID
            AND d.Source_airport_ID IS NOT DISTINCT FROM r.Source_airport_ID
            AND d.Destination_airport_ID IS NOT DISTINCT FROM r.Destination_airport_ID) AS duplicate,
    (r.Airline_ID IS NULL OR r.Source_airport_ID IS NULL OR r.Destination_airport_ID IS NULL)
      AS incomplete,
    EXISTS (SELECT 1 FROM out o WHERE o.Source_airport_ID IS NOT DISTINCT FROM r.Source_airport_ID)
      AS outlier_source
  FROM routes r)
SELECT * FROM f
WHERE missing_source OR missing_destination OR missing_airline OR duplicate OR incomplete
   OR outlier_source
"""


def orphan_reference_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing airport and airline IDs referenced by routes, with how many routes use them.

    Routes are first reduced to (ID, end) counts, which Spark combines map-side; only
    those counts meet the parent keys.
    """
    n = network(spark, data_dir)
    r = n.routes
    ends = r.select(
        F.explode(
            F.array(
                F.struct(F.col("Source_airport_ID").alias("id"), F.lit(1).alias("src"),
                         F.lit(0).alias("dst")),
                F.struct(F.col("Destination_airport_ID").alias("id"), F.lit(0).alias("src"),
                         F.lit(1).alias("dst")),
            )
        ).alias("e"),
        F.when(F.col("Source_airport_ID") == F.col("Destination_airport_ID"), 1)
        .otherwise(0).alias("loop"),
    ).select("e.id", "e.src", "e.dst", "loop").where(F.col("id").isNotNull())
    airport_use = ends.groupBy("id").agg(
        F.sum("src").cast("bigint").alias("as_source"),
        F.sum("dst").cast("bigint").alias("as_destination"),
        # A route with the same airport at both ends counts once.
        F.sum(F.col("dst") * F.col("loop")).cast("bigint").alias("_both"),
    )
    airport_use = airport_use.join(
        n.airports.select(F.col("Airport_ID").alias("id")), "id", "left_anti"
    ).select(
        F.lit("airport").alias("kind"),
        F.col("id").alias("missing_id"),
        (F.col("as_source") + F.col("as_destination") - F.col("_both")).alias("route_rows"),
        "as_source",
        "as_destination",
    )
    airline_use = (
        group_counts(r.where(F.col("Airline_ID").isNotNull()), "Airline_ID", "route_rows")
        .join(n.airlines.select("Airline_ID"), "Airline_ID", "left_anti")
        .select(
            F.lit("airline").alias("kind"),
            F.col("Airline_ID").alias("missing_id"),
            "route_rows",
            F.lit(None).cast("bigint").alias("as_source"),
            F.lit(None).cast("bigint").alias("as_destination"),
        )
    )
    return airport_use.unionByName(airline_use)


ORPHAN_REFERENCE_COUNTS_SQL = """
WITH ap AS (
  SELECT id, SUM(src) AS as_source, SUM(dst) AS as_destination, COUNT(DISTINCT rid) AS route_rows
  FROM (SELECT Route_ID AS rid, Source_airport_ID AS id, 1 AS src, 0 AS dst FROM routes
        UNION ALL
        SELECT Route_ID, Destination_airport_ID, 0, 1 FROM routes) u
  WHERE id IS NOT NULL AND id NOT IN (SELECT Airport_ID FROM airports)
  GROUP BY id)
SELECT 'airport' AS kind, id AS missing_id, route_rows::BIGINT AS route_rows,
       as_source::BIGINT AS as_source, as_destination::BIGINT AS as_destination FROM ap
UNION ALL
SELECT 'airline', Airline_ID, COUNT(*), NULL::BIGINT, NULL::BIGINT FROM routes
WHERE Airline_ID IS NOT NULL AND Airline_ID NOT IN (SELECT Airline_ID FROM airlines)
GROUP BY Airline_ID
"""


def airline_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per airline ID used by routes (null one group): routes and how many fail each check."""
    n = network(spark, data_dir)
    flagged = check_flags(n.routes, n.airports, n.airlines)

    def count_if(c: str):
        return F.count_if(F.col(c)).cast("bigint")

    per_airline = flagged.groupBy("Airline_ID").agg(
        F.count(F.lit(1)).cast("bigint").alias("routes"),
        count_if("missing_source").alias("missing_source"),
        count_if("missing_destination").alias("missing_destination"),
        count_if("incomplete").alias("incomplete"),
        count_if("duplicate").alias("duplicate_rows"),
    )
    known = n.airlines.select("Airline_ID").distinct().withColumn("known", F.lit(True))
    out = per_airline.join(known, "Airline_ID", "left")
    return out.select(
        "Airline_ID", "routes", F.coalesce("known", F.lit(False)).alias("known"),
        "missing_source", "missing_destination", "incomplete", "duplicate_rows",
    )


AIRLINE_QUALITY_SCORECARD_SQL = """
WITH dup AS (SELECT Airline_ID, Source_airport_ID, Destination_airport_ID FROM routes
             GROUP BY ALL HAVING COUNT(*) > 1),
f AS (
  SELECT r.Airline_ID,
    NOT EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Source_airport_ID) AS ms,
    NOT EXISTS (SELECT 1 FROM airports a WHERE a.Airport_ID = r.Destination_airport_ID) AS md,
    (r.Airline_ID IS NULL OR r.Source_airport_ID IS NULL OR r.Destination_airport_ID IS NULL) AS inc,
    EXISTS (SELECT 1 FROM dup d WHERE d.Airline_ID IS NOT DISTINCT FROM r.Airline_ID
            AND d.Source_airport_ID IS NOT DISTINCT FROM r.Source_airport_ID
            AND d.Destination_airport_ID IS NOT DISTINCT FROM r.Destination_airport_ID) AS dp
  FROM routes r)
SELECT Airline_ID, COUNT(*) AS routes,
       COALESCE(Airline_ID IN (SELECT Airline_ID FROM airlines), FALSE) AS known,
       COUNT(*) FILTER (WHERE ms) AS missing_source,
       COUNT(*) FILTER (WHERE md) AS missing_destination,
       COUNT(*) FILTER (WHERE inc) AS incomplete,
       COUNT(*) FILTER (WHERE dp) AS duplicate_rows
FROM f GROUP BY Airline_ID
"""

ROUTE_COLUMNS = ROUTES.names


CODE_REFERENCES = (
    ("Airline", "Airline_ID", "airlines", "Airline_ID"),
    ("Source_airport", "Source_airport_ID", "airports", "Airport_ID"),
    ("Destination_airport", "Destination_airport_ID", "airports", "Airport_ID"),
)


def route_code_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes whose airline or airport code names neither code of the row their ID
    references: one row per (route, code column).

    Only routes with a non-null code and an ID that matches a parent are compared;
    the code must equal the parent's IATA or ICAO text exactly.
    """
    n = network(spark, data_dir)
    parents = {"airports": n.airports, "airlines": n.airlines}
    out = None
    for code, fk, parent_name, pk in CODE_REFERENCES:
        parent = parents[parent_name].select(
            F.col(pk).alias("parent_id"), F.col("IATA").alias("parent_iata"),
            F.col("ICAO").alias("parent_icao"))
        rows = n.routes.select("Route_ID", F.col(code).alias("code"), F.col(fk).alias("parent_id"))
        found = rows.where(F.col("code").isNotNull()).join(parent, "parent_id").where(
            ~F.coalesce(F.col("code") == F.col("parent_iata"), F.lit(False))
            & ~F.coalesce(F.col("code") == F.col("parent_icao"), F.lit(False))
        ).select("Route_ID", F.lit(code).alias("code_column"), "code", "parent_id",
                 "parent_iata", "parent_icao")
        out = found if out is None else out.unionByName(found)
    return out


ROUTE_CODE_MISMATCHES_SQL = " UNION ALL ".join(
    f"""
SELECT r.Route_ID, '{code}' AS code_column, r.{code} AS code, p.{pk} AS parent_id,
       p.IATA AS parent_iata, p.ICAO AS parent_icao
FROM routes r JOIN {parent} p ON p.{pk} = r.{fk}
WHERE r.{code} IS NOT NULL
  AND r.{code} IS DISTINCT FROM p.IATA AND r.{code} IS DISTINCT FROM p.ICAO
""" for code, fk, parent, pk in CODE_REFERENCES)


def self_loop_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes that start and end at the same airport ID."""
    routes = network(spark, data_dir).routes
    return routes.where(F.col("Source_airport_ID") == F.col("Destination_airport_ID"))


SELF_LOOP_ROUTES_SQL = """
SELECT * FROM routes WHERE Source_airport_ID = Destination_airport_ID
"""


def shared_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airports whose IATA or ICAO code is also held by another airport, one row per
    (code kind, airport) with the number of airports sharing the code.

    Codes are grouped first (combined map-side), and only codes held by several
    airports are joined back to the airports.
    """
    airports = network(spark, data_dir).airports
    out = None
    for kind in ("IATA", "ICAO"):
        coded = airports.where(F.col(kind).isNotNull() & (F.trim(F.col(kind)) != "")).select(
            F.lit(kind).alias("code_kind"), F.col(kind).alias("code"), "Airport_ID")
        shared = coded.groupBy("code_kind", "code").agg(
            F.count_distinct("Airport_ID").cast("bigint").alias("airports_sharing")
        ).where(F.col("airports_sharing") > 1)
        part = coded.join(shared, ["code_kind", "code"]).distinct()
        out = part if out is None else out.unionByName(part)
    return out.select("code_kind", "code", "Airport_ID", "airports_sharing")


SHARED_AIRPORT_CODES_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT '{kind}' AS code_kind, a.{kind} AS code, a.Airport_ID, s.n AS airports_sharing
FROM airports a JOIN (
  SELECT {kind} AS code, COUNT(DISTINCT Airport_ID) AS n FROM airports
  WHERE {kind} IS NOT NULL AND trim({kind}) <> '' GROUP BY {kind} HAVING COUNT(DISTINCT Airport_ID) > 1
) s ON s.code = a.{kind}
""" for kind in ("IATA", "ICAO"))


def _text_limits() -> list[tuple[str, str, str, int]]:
    from airlint.schemas import TABLES

    return [(name, spec.key, c.name, c.max_chars)
            for name, spec in TABLES.items() for c in spec.columns if c.max_chars]


def overlong_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored text values longer than their column's declared limit, one row per
    (table, key, column), with the length in characters and the limit."""
    n = network(spark, data_dir)
    frames = {"airports": n.airports, "airlines": n.airlines, "routes": n.routes}
    out = None
    for table, key, column, limit in _text_limits():
        part = frames[table].where(F.length(column) > limit).select(
            F.lit(table).alias("table"), F.col(key).alias("row_key"),
            F.lit(column).alias("column"), F.length(column).cast("int").alias("length"),
            F.lit(limit).cast("int").alias("max_chars"))
        out = part if out is None else out.unionByName(part)
    return out


OVERLONG_TEXT_VALUES_SQL = " UNION ALL ".join(f"""
SELECT '{table}' AS "table", {key} AS row_key, '{column}' AS "column",
       CAST(length({column}) AS INTEGER) AS length, {limit} AS max_chars
FROM {table} WHERE length({column}) > {limit}
""" for table, key, column, limit in _text_limits())
