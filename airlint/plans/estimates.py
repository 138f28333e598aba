"""Estimates for quick looks at very large route tables.

Distinct triples use a HyperLogLog++ sketch, quantiles use Spark's approximate
percentile, and both merge per-partition sketches, so no step gathers the rows.
Heavy airlines are found from grouped counts that Spark combines map-side. The
sampled rates check a Bernoulli sample of routes against the full parents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators.checks import incomplete, orphans
from airlint.operators.stats import group_counts
from airlint.plans.common import ROUTE_KEYS, network
from airlint.session import shared_dir

# Relative standard deviation of the distinct-count sketch: 0.5%, so the 2% error
# allowed for the estimate is four standard deviations.
DISTINCT_RSD = 0.005
# Rank accuracy of the quantile sketch: its rank error is at most n / 10,000.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)
HEAVY_SHARE = 0.02
SAMPLE_FRACTION = 0.01
SAMPLE_SEED = 20240101


def _triple_text():
    # Nulls are values of their own: each ID becomes text, a null becomes an empty
    # field, and the separator keeps positions apart.
    return F.concat_ws(
        "|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ROUTE_KEYS],
        *[F.col(c).isNull().cast("int").cast("string") for c in ROUTE_KEYS],
    )


def approx_distinct_route_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of distinct (airline, source, destination) ID triples."""
    routes = network(spark, data_dir).routes
    return routes.agg(
        F.approx_count_distinct(_triple_text(), DISTINCT_RSD).cast("double").alias(
            "distinct_triples")
    )


def approx_route_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile of routes per source airport (null a group)."""
    counts = group_counts(network(spark, data_dir).routes, "Source_airport_ID", "total_routes")
    marks = counts.agg(
        F.percentile_approx("total_routes", list(QUANTILES), QUANTILE_ACCURACY).alias("v")
    )
    return marks.select(
        F.explode(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"),
                               F.col("v").alias("total_routes"))).alias("p")
    ).select(
        F.col("p.quantile").cast("double").alias("quantile"),
        F.col("p.total_routes").cast("bigint").alias("total_routes"),
    )


def approx_top_airlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Airline IDs (null a group) carrying at least 2% of routes, with their counts.

    The counts come from a grouped aggregate, so they are exact and each hot airline
    costs one partial row per partition.
    """
    routes = network(spark, data_dir).routes
    total = routes.agg(F.count(F.lit(1))).scalar()
    counts = group_counts(routes, "Airline_ID", "est_count")
    return counts.where(F.col("est_count") >= F.lit(HEAVY_SHARE) * total)


def sampled_anomaly_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of a 1% Bernoulli sample of routes failing each row-level basic check."""
    n = network(spark, data_dir)
    shared_dir(spark)
    sample = n.routes.sample(fraction=SAMPLE_FRACTION, seed=SAMPLE_SEED).checkpoint(eager=True)
    m = sample.agg(F.count(F.lit(1)).cast("bigint")).scalar()
    flagged = {
        "missing_source_airports": orphans(sample, n.airports, "Source_airport_ID", "Airport_ID"),
        "missing_destination_airports": orphans(
            sample, n.airports, "Destination_airport_ID", "Airport_ID"),
        "missing_airlines": orphans(sample, n.airlines, "Airline_ID", "Airline_ID"),
        "incomplete_routes": incomplete(sample, ROUTE_KEYS),
    }
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("flagged_rows")).select(
            F.lit(name).alias("check"), m.alias("sampled_rows"), "flagged_rows")
        for name, df in flagged.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("share", F.try_divide("flagged_rows", "sampled_rows"))
