"""Physical plans: no Python in the row path, pruned and filtered scans, anti joins."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F

from airlint.operators import graph as G
from airlint.operators.keys import enforce_foreign_keys, enforce_primary_key
from airlint.operators.sequence import number_rows
from airlint.plans import checks as K
from airlint.plans import ingest as I
from airlint.plans import ranking as R
from airlint.plans import summary as S
from airlint.plans.common import network
from conftest import sf_dir


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


LAZY = [
    K.missing_source_airports, K.duplicate_routes, K.incomplete_routes,
    K.duplicate_route_members, K.route_check_flags, R.routes_per_airport, R.airline_rank,
    R.top_airlines, R.outlier_airports, S.anomaly_summary, I.scan_typed_routes,
    I.enforce_foreign_keys_routes, I.assign_route_ids,
]


@pytest.mark.parametrize("query", LAZY, ids=[q.__name__ for q in LAZY])
def test_no_python_in_plans(spark, query):
    plan = plan_of(query(spark, sf_dir("sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                   "MapInPandas", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert marker not in plan, marker


def test_orphans_are_anti_joins(spark):
    plan = plan_of(K.missing_airlines(spark, sf_dir("sf0.001")))
    assert "LeftAnti" in plan


def test_counts_read_only_their_column(spark):
    plan = plan_of(R.routes_per_airport(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<Source_airport_ID:bigint>" in plan


def test_incomplete_filter_reaches_the_scan(spark):
    plan = plan_of(K.incomplete_routes(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [Or(Or(IsNull(Airline_ID),IsNull(Source_airport_ID))" in plan


def test_only_small_sides_go_to_one_partition(spark):
    # The rank histogram and the top-ten prefix are the only single-partition steps.
    plan = plan_of(R.airline_rank(spark, sf_dir("sf0.001")))
    assert plan.count("SinglePartition") <= 1
    # Member positions come from range partitions materialized in a checkpoint; the
    # final plan groups by (partition, triple) blocks and never gathers a triple.
    plan = plan_of(K.duplicate_route_members(spark, sf_dir("sf0.001")))
    assert "SinglePartition" not in plan


def test_hot_keys_are_split_when_keys_are_enforced(spark):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.shuffle.partitions": "16",
    }
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        rows = spark.range(0, 400_000, 1, 8).select(
            F.when(F.col("id") % 2 == 0, 7).otherwise(F.col("id") % 50_000).alias("key"),
            F.lit("f").alias("file_name"), F.col("id").alias("line_no"))
        stored = spark.range(1, 6, 2).select(F.col("id").alias("key"))
        accepted = enforce_primary_key(rows, "key", stored).accepted.agg(F.count(F.lit(1)).alias("n"))
        # 25,000 odd keys; 1, 3 and 5 are stored.
        assert accepted.collect()[0]["n"] == 24_997
        assert "skew=true" in accepted._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def test_routes_are_not_sorted_for_short_key_lists(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
        n = network(spark, sf_dir("sf0.01"))
        plan = plan_of(enforce_foreign_keys(n.routes, n.airports, n.airlines).accepted)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_scores_are_sent_to_links_that_stay_in_place(spark):
    links = G._by_source(spark.range(1000).selectExpr("id % 40 AS src", "id % 50 AS dst", "0.1D AS share"), 4)
    scores = spark.range(50).selectExpr("id AS node", "0.02D AS score").checkpoint()
    incoming = G._incoming(links, scores)
    assert incoming.count() == 50
    plan = incoming._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    # One exchange for the scores, one for the sums.
    assert incoming._jdf.queryExecution().executedPlan().toString().count("ENSURE_REQUIREMENTS") == 2
    links.unpersist()


def test_numbered_rows_lie_in_columnar_files(spark):
    plan = plan_of(number_rows(spark.range(100).withColumnRenamed("id", "k"), order=["k"]))
    assert "Scan parquet" in plan and "ExistingRDD" not in plan
