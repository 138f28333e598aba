"""How likely each route is wrong, learned from reviewed routes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from airlint.operators.nearest import great_circle_km
from airlint.plans.common import ROUTE_KEYS, Network, network
from airlint.schemas import ROUTES

FEATURES = ["leg_km", "Stops", "carrier_rate", "gaps", *[f"no_{c}" for c in ROUTES.names if c != "Route_ID"]]
#: Reviews that a carrier needs for its own rate to weigh as much as the overall one; parts that keep a review out of its own rate.
_STEADY, _PARTS = 20, 5


def route_features(n: Network) -> DataFrame:
    """Length, stops and gaps of each route. A length is -1 if an end or its place isn't known."""
    def ends(key: str, prefix: str) -> DataFrame:
        return n.airports.select(F.col("Airport_ID").alias(key), F.col("Latitude").alias(f"{prefix}_lat"), F.col("Longitude").alias(f"{prefix}_lon"))

    placed = n.routes.join(ends("Source_airport_ID", "from"), "Source_airport_ID", "left").join(ends("Destination_airport_ID", "to"), "Destination_airport_ID", "left")
    missing = {f"no_{c}": F.col(c).isNull().cast("double") for c in ROUTES.names if c != "Route_ID"}
    leg = great_circle_km(*map(F.col, ("from_lat", "from_lon", "to_lat", "to_lon")))
    return placed.select(
        "Route_ID", "Airline_ID", F.coalesce(leg, F.lit(-1.0)).alias("leg_km"), F.coalesce(F.col("Stops").cast("double"), F.lit(-1.0)).alias("Stops"),
        sum((F.col(k).isNull().cast("double") for k in ROUTE_KEYS), F.lit(0.0)).alias("gaps"), *[v.alias(k) for k, v in missing.items()])


def _rated(rows: DataFrame, reviews: DataFrame, apart: bool) -> DataFrame:
    """The rows with their carrier's share of wrong routes; ``apart`` leaves out the reviews in a row's own part."""
    part = lambda: F.pmod(F.xxhash64("Route_ID"), F.lit(_PARTS))
    seen = reviews.groupBy("Airline_ID", part().alias("part")).agg(F.count("*").alias("n"), F.sum("label").alias("wrong"))
    mean = reviews.agg(F.coalesce(F.avg("label"), F.lit(0.0))).first()[0]
    whole = seen.groupBy("Airline_ID").agg(F.sum("n").alias("n"), F.sum("wrong").alias("wrong"), F.map_from_entries(
        F.collect_list(F.struct("part", F.struct("n", "wrong")))).alias("parts")).withColumnRenamed("Airline_ID", "carrier")
    own = F.try_element_at("parts", part())
    less = lambda c: F.coalesce(F.col(c), F.lit(0)) - (F.coalesce(own[c], F.lit(0)) if apart else F.lit(0))
    rate = (less("wrong") + _STEADY * mean) / (less("n") + _STEADY)
    return rows.join(whole, F.col("Airline_ID").eqNullSafe(F.col("carrier")), "left").withColumn("carrier_rate", rate).drop("carrier", "n", "wrong", "parts")


def learn_route_scores(features: DataFrame, reviews: DataFrame, seed: int = 1) -> tuple[PipelineModel, DataFrame]:
    """Boosted trees fitted to the decided ``reviews``, and the reviewed routes that carriers are rated by."""
    decided = reviews.where(F.col("Wrong").isNotNull()).select("Route_ID", F.col("Wrong").cast("double").alias("label"))
    known = features.join(decided, "Route_ID").cache()
    trees = GBTClassifier(maxIter=20, maxDepth=4, stepSize=0.2, seed=seed, cacheNodeIds=False)
    steps = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), trees])
    return steps.fit(_rated(known, known, apart=True)), known


def score_routes(features: DataFrame, model: PipelineModel, known: DataFrame) -> DataFrame:
    """Route_ID, leg_km (null if unknown) and the chance from 0 to 1 that the route is wrong."""
    scored = model.transform(_rated(features, known, apart=False))
    return scored.select("Route_ID", F.when(F.col("leg_km") >= 0, F.col("leg_km")).alias("leg_km"), vector_to_array("probability")[1].alias("score"))


def held_out(route_id: Column) -> Column:
    """Reviews of a fifth of the routes are kept back to measure the scores."""
    return F.crc32(route_id.cast("string")) % 5 == 0


def route_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every route by a model learned from the reviews that aren't held out."""
    reviews = spark.read.parquet(f"{data_dir}/route_reviews.parquet")
    features = route_features(network(spark, data_dir))
    model, known = learn_route_scores(features, reviews.where(~held_out(F.col("Route_ID"))))
    return score_routes(features, model, known).withColumn("held_out", held_out(F.col("Route_ID")))
