"""Loads that later sessions go on with, and results found by name."""

from __future__ import annotations

import os

import pandas as pd
import pytest

from airlint.plans import deliveries as D
from airlint.plans import jobs as J
from airlint.schemas import FEEDS, TABLES
from airlint.sources.results import read_named, write_named
from conftest import sf_dir
from test_loads_plain import plain_primary_key, stored_keys
from test_scans import expected_rows


def plain_replay(folder: str, work: str) -> list[tuple[str, dict[str, int], int]]:
    """For each month its name, the size of each table by then, and the routes stored without all three IDs."""
    feeds = {t: pd.read_parquet(os.path.join(folder, f"{f}.parquet")) for t, f in FEEDS.items()}
    keys = {t: stored_keys(folder, t) for t in ("airports", "airlines")}
    routes = pd.read_parquet(os.path.join(folder, "routes.parquet"))
    size = len(routes)
    incomplete = int(routes[["Airline_ID", "Source_airport_ID", "Destination_airport_ID"]].isna().any(axis=1).sum())
    columns = [c.name for c in TABLES["routes"].file_columns]
    out = []
    for month in sorted({m for f in feeds.values() for m in f.received_at.dt.to_period("M")}):
        own = os.path.join(work, str(month))
        os.makedirs(own)
        for table, feed in feeds.items():
            first = feed.groupby(["file_name", "line_no"]).received_at.transform("min").dt.to_period("M")
            feed[(first == month) & (feed.received_at.dt.to_period("M") == month)].to_parquet(os.path.join(own, f"{FEEDS[table]}.parquet"))
        for table in keys:
            pd.DataFrame({TABLES[table].key: sorted(keys[table])}).to_parquet(os.path.join(own, f"{table}.parquet"))
            keys[table] = keys[table] | set(plain_primary_key(own, table)[0])
        for row in expected_rows(own, "routes").values():
            ids = [row[columns.index(c)] for c in ("Airline_ID", "Source_airport_ID", "Destination_airport_ID")]
            if all(i is None or i in keys[t] for i, t in zip(ids, ("airlines", "airports", "airports"))):
                size, incomplete = size + 1, incomplete + (None in ids)
        out.append((f"{(month + 1).start_time:%Y-%m-%d %H:%M:%S}", {**{t: len(k) for t, k in keys.items()}, "routes": size}, incomplete))
    return out


def test_the_newest_complete_result_is_found_by_name(spark, tmp_path):
    root = str(tmp_path)
    numbers = lambda n: spark.range(n)
    with pytest.raises(FileNotFoundError):
        read_named(spark, root, "a", numbers(1).schema)
    for n in (3, 12, 5):
        write_named(numbers(n), root, "a")
        assert read_named(spark, root, "a", numbers(1).schema).count() == n
    with pytest.raises(Exception, match="made to fail"):
        write_named(numbers(9).selectExpr("if(id = 7, raise_error('made to fail'), id) AS id"), root, "a")
    assert read_named(spark, root, "a", numbers(1).schema).count() == 5


def test_check_results_lie_under_the_names_of_the_checks(spark):
    folder = sf_dir("sf0.001")
    for job in (J.basic_checks, J.window_checks, J.basic_checks):
        for r in job(spark, folder).collect():
            builders = {**J.basic_check_builders(J._stored(spark, folder)), **J.window_check_builders(J._stored(spark, folder))}
            schema = builders[r.check]().schema
            assert read_named(spark, J.results_dir(spark, folder), r.check, schema).count() == r.rows


def test_flags_join_short_key_lists_without_moving_the_routes(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "64k")
    try:
        stored = J._stored(spark, sf_dir("sf0.01"))
        plan = D.check_flags(stored.routes, stored.airports, stored.airlines)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    joins = [line for line in plan.splitlines() if "Join" in line and "_bad_" in line]
    assert len(joins) == 3 and all("BroadcastHashJoin" in line for line in joins)
