"""Loads, jobs, history and streams, checked by their laws and against batch versions."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from airlint.plans import estimates as E
from airlint.plans import ingest as I
from airlint.plans import jobs as J
from airlint.plans import network as N
from airlint.plans import streams as ST
from airlint.plans.common import ROUTE_KEYS, Network
from airlint.schemas import FEED_SCHEMA
from airlint.sources.attempts import committed_batches
from airlint.sources.results import read_result, same_rows, write_result
from airlint.sources.tables import read_table
from airlint.streaming import feeds as SF
from conftest import duck, sf_dir

D = "sf0.01"


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_primary_key_laws(spark):
    d = sf_dir("odd")
    parsed = I.scan_typed_airports(spark, d)
    accepted = I.enforce_primary_key_airports(spark, d)
    rejected = I.airport_key_conflicts(spark, d)
    assert accepted.count() + rejected.count() == parsed.count()
    assert accepted.select("Airport_ID").distinct().count() == accepted.count()
    stored = read_table(spark, d, "airports").select("Airport_ID")
    assert accepted.join(stored, "Airport_ID").count() == 0
    reasons = {r["reason"] for r in rejected.collect()}
    assert reasons <= {"null_key", "stored", "repeated"}
    rep = rejected.where(F.col("reason") == "repeated")
    assert rep.where(F.col("winner_file").isNull()).count() == 0


def test_foreign_key_laws(spark):
    d = sf_dir("odd")
    parsed = I.scan_typed_routes(spark, d).count()
    acc, rej = I.enforce_foreign_keys_routes(spark, d), I.rejected_routes(spark, d)
    assert acc.count() + rej.count() == parsed
    assert rej.where(~(F.col("bad_airline") | F.col("bad_source") | F.col("bad_destination"))
                     ).count() == 0
    ids = I.assign_route_ids(spark, d)
    m = read_table(spark, d, "routes").agg(F.max("Route_ID")).first()[0]
    got = sorted(r["Route_ID"] for r in ids.collect())
    assert got == list(range(m + 1, m + 1 + acc.count()))


def test_a_failing_check_does_not_stop_the_others(spark):
    d = sf_dir("sf0.001")
    n = J._stored(spark, d)
    broken = Network(n.routes.drop("Destination_airport_ID"), n.airports, n.airlines)
    out = tempfile.mkdtemp(prefix="checks-")
    status = {r["check"]: r for r in J.run_checks(spark, J.basic_check_builders(broken), out)
              .collect()}
    assert status["missing_destination_airports"]["status"] == "failed"
    assert status["missing_destination_airports"]["rows"] is None
    assert status["missing_source_airports"]["status"] == "ok"
    assert status["duplicate_routes"]["status"] == "failed"
    assert status["missing_airlines"]["status"] == "ok"
    assert os.path.isdir(os.path.join(out, "missing_destination_airports_error"))
    good = J.basic_checks(spark, d).collect()
    assert all(r["status"] == "ok" for r in good)


def test_csv_round_trip_with_awkward_text(spark):
    # Text values made up for the test: quotes, commas, blanks, empty and null.
    df = spark.createDataFrame(
        [(1, 'say "hi"', " padded "), (2, "a,b", ""), (3, None, "Élan"), (4, "line\nbreak", "x")],
        "id bigint, a string, b string")
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    assert write_result(df, path) == 4
    back = read_result(spark, path, df.schema)
    assert same_rows(df, back).first()["round_trip_equal"]
    export = J.export_check_csv(spark, sf_dir("sf0.001")).collect()
    assert all(r["round_trip_equal"] and r["written"] == r["rows"] for r in export)


def split_feed(spark, d, table, parts):
    """The stored feed rewritten as several files in arrival order, to drive many batches."""
    folder = tempfile.mkdtemp(prefix=f"{table}-stream-")
    feed = read_table(spark, d, {"routes": "route_feed", "airports": "airport_feed"}[table])
    order = Window.orderBy("received_at", "file_name", "line_no")
    ordered = feed.withColumn("_part", F.ntile(parts).over(order))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").write.parquet(f"{folder}/part{p:03d}")
    return folder


def test_route_stream_equals_batch_and_survives_restart(spark):
    d = sf_dir(D)
    folder = split_feed(spark, d, "routes", 4)
    root = tempfile.mkdtemp(prefix="ingest-")
    airports = read_table(spark, d, "airports").select("Airport_ID").unionByName(
        I.enforce_primary_key_airports(spark, d).select("Airport_ID"))
    airlines = read_table(spark, d, "airlines").select("Airline_ID").unionByName(
        I.enforce_primary_key_airlines(spark, d).select("Airline_ID"))
    sink = SF.RouteIngest(root, read_table(spark, d, "routes"), airports, airlines)
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/part*")
    SF.run_stream(stream, sink, f"{root}/checkpoint")
    SF.run_stream(stream, sink, f"{root}/checkpoint")
    got = sink.result(spark)
    batch = I.enforce_foreign_keys_routes(spark, d)
    assert rows(got.drop("Route_ID")) == rows(batch)
    ids = [r["Route_ID"] for r in got.collect()]
    assert len(set(ids)) == len(ids)
    assert min(ids) > read_table(spark, d, "routes").agg(F.max("Route_ID")).first()[0]


def test_summary_stream_equals_batch(spark):
    d = sf_dir(D)
    folder = split_feed(spark, d, "routes", 3)
    root = tempfile.mkdtemp(prefix="summary-")
    n = J._stored(spark, d)
    sink = SF.SummaryKeeper(root, n.routes, n.airports, n.airlines)
    stream = spark.readStream.schema(FEED_SCHEMA).option("maxFilesPerTrigger", 1).parquet(
        f"{folder}/part*")
    SF.run_stream(stream, sink, f"{root}/checkpoint")
    parsed = I.scan_typed_routes(spark, d).select(*ROUTE_KEYS)
    both = n.routes.select(*ROUTE_KEYS).unionByName(parsed)
    from airlint.operators.summary import anomaly_summary

    assert rows(sink.result(spark)) == rows(anomaly_summary(both, n.airports, n.airlines))


def test_airport_stream_equals_merge(spark):
    d = sf_dir(D)
    assert rows(ST.stream_airport_merge(spark, d)) == rows(I.merge_airports_feed(spark, d))


def test_small_files_of_a_stream_share_a_batch(spark):
    d = sf_dir(D)
    folder, root = split_feed(spark, d, "airports", 3), tempfile.mkdtemp(prefix="merge-")
    sink = SF.AirportMerge(root, read_table(spark, d, "airports"))
    SF.run_stream(SF.read_feed_stream(spark, f"{folder}/part*"), sink, f"{root}/checkpoint")
    assert list(committed_batches(spark, f"{root}/inserted")) == [0]
    assert rows(sink.result(spark)) == rows(I.merge_airports_feed(spark, d))


def test_hourly_arrivals_stream(spark):
    out = ST.stream_feed_arrivals_hourly(spark, sf_dir(D))
    assert out.count() >= 1
    assert out.where(F.col("lines") <= 0).count() == 0


def test_page_rank_matches_power_iteration(spark):
    d = sf_dir("sf0.001")
    got = {r["Airport_ID"]: r["score"] for r in N.airport_rank_scores(spark, d).collect()}
    con = duck(d)
    nodes = sorted({r[0] for r in con.execute(
        "SELECT Airport_ID FROM airports UNION SELECT Source_airport_ID FROM routes "
        "WHERE Source_airport_ID IS NOT NULL UNION SELECT Destination_airport_ID FROM routes "
        "WHERE Destination_airport_ID IS NOT NULL").fetchall()})
    index = {v: i for i, v in enumerate(nodes)}
    m = np.zeros((len(nodes), len(nodes)))
    for s, t in con.execute("SELECT Source_airport_ID, Destination_airport_ID FROM routes WHERE "
                            "Source_airport_ID IS NOT NULL AND Destination_airport_ID IS NOT NULL"
                            ).fetchall():
        m[index[t], index[s]] += 1
    out = m.sum(axis=0)
    n = len(nodes)
    p = np.full(n, 1 / n)
    for _ in range(500):
        dangling = p[out == 0].sum()
        p = 0.15 / n + 0.85 * (m @ np.where(out > 0, p / np.where(out > 0, out, 1), 0) + dangling / n)
    assert abs(sum(got.values()) - 1) < 1e-6
    for v, i in index.items():
        assert math.isclose(got[v], p[i], rel_tol=1e-3)


def test_estimates_within_tolerance(spark):
    d = sf_dir(D)
    con = duck(d)
    exact = con.execute("SELECT COUNT(*) FROM (SELECT DISTINCT Airline_ID, Source_airport_ID, "
                        "Destination_airport_ID FROM routes)").fetchone()[0]
    est = E.approx_distinct_route_triples(spark, d).first()[0]
    assert abs(est - exact) <= 0.02 * exact
    counts = sorted(r[0] for r in con.execute(
        "SELECT COUNT(*) FROM routes GROUP BY Source_airport_ID").fetchall())
    n = len(counts)
    for r in E.approx_route_count_quantiles(spark, d).collect():
        ranks = [i for i, c in enumerate(counts, 1) if c == r["total_routes"]]
        assert ranks and any(abs(k - r["quantile"] * n) <= 0.01 * n + 1 for k in ranks)
    total = con.execute("SELECT COUNT(*) FROM routes").fetchone()[0]
    heavy = {r["Airline_ID"]: r["est_count"] for r in E.approx_top_airlines(spark, d).collect()}
    for a, c in con.execute("SELECT Airline_ID, COUNT(*) FROM routes GROUP BY 1").fetchall():
        if c >= 0.02 * total:
            assert abs(heavy[a] - c) <= 0.005 * total
        if c < 0.015 * total:
            assert a not in heavy
    exact = dict(con.execute("""
        SELECT 'missing_source_airports', AVG(CASE WHEN Source_airport_ID IN
               (SELECT Airport_ID FROM airports) THEN 0 ELSE 1 END) FROM routes
        UNION ALL SELECT 'missing_destination_airports', AVG(CASE WHEN Destination_airport_ID IN
               (SELECT Airport_ID FROM airports) THEN 0 ELSE 1 END) FROM routes
        UNION ALL SELECT 'missing_airlines', AVG(CASE WHEN Airline_ID IN
               (SELECT Airline_ID FROM airlines) THEN 0 ELSE 1 END) FROM routes
        UNION ALL SELECT 'incomplete_routes', AVG(CASE WHEN Airline_ID IS NULL
               OR Source_airport_ID IS NULL OR Destination_airport_ID IS NULL THEN 1 ELSE 0 END)
               FROM routes""").fetchall())
    rates = E.sampled_anomaly_rates(spark, d).collect()
    assert {r["check"] for r in rates} == set(exact)
    for r in rates:
        p, m = exact[r["check"]], r["sampled_rows"]
        assert m > 0 and r["share"] == r["flagged_rows"] / m
        assert abs(r["share"] - p) <= 4 * math.sqrt(p * (1 - p) / m) + 1 / m


def test_repartitioning_changes_nothing(spark):
    from airlint.operators.summary import anomaly_summary

    n = J._stored(spark, sf_dir("odd"))
    base = rows(anomaly_summary(n.routes, n.airports, n.airlines))
    for parts in (1, 3, 17):
        shuffled = n.routes.repartition(parts, "Route_ID")
        assert rows(anomaly_summary(shuffled, n.airports.repartition(parts), n.airlines)) == base


def test_report_counts_fail_as_null_not_zero(spark):
    d = sf_dir("sf0.001")
    n = J._stored(spark, d)
    # Airports without their key column: only the two airport-orphan counts can fail.
    broken = Network(n.routes, n.airports.drop("Airport_ID"), n.airlines)
    summary = {r["Anomaly_Type"]: r["Count"] for r in
               J.write_report(broken, tempfile.mkdtemp(prefix="report-")).collect()}
    assert summary["missing_source_airports"] is None
    assert summary["missing_destination_airports"] is None
    assert summary["missing_airlines"] is not None and summary["incomplete_routes"] is not None
    assert len(summary) == 6


def test_report_source_is_chosen_once(spark):
    d = sf_dir("sf0.001")
    for t in ("routes", "airports", "airlines"):
        read_table(spark, d, t).write.mode("overwrite").saveAsTable(f"default.chosen_{t}")
    spark.sql("CREATE DATABASE IF NOT EXISTS chosen")
    for t in ("routes", "airports", "airlines"):
        spark.sql(f"CREATE OR REPLACE VIEW chosen.{t} AS SELECT * FROM default.chosen_{t}")
    source, n = J.choose_source(spark, "/nonexistent-folder", namespace="chosen")
    assert source == "tables"
    from airlint.operators.summary import anomaly_summary

    stored = J._stored(spark, d)
    assert rows(anomaly_summary(n.routes, n.airports, n.airlines)) == rows(
        anomaly_summary(stored.routes, stored.airports, stored.airlines))
    empty = tempfile.mkdtemp(prefix="nostore-")
    for feed in ("airport_feed", "airline_feed", "route_feed"):
        read_table(spark, d, feed).write.parquet(f"{empty}/{feed}.parquet")
    source, n = J.choose_source(spark, empty)
    assert source == "files"
    assert n.routes.count() == I.scan_typed_routes(spark, d).count()


def test_hourly_arrivals_match_plain_counts(spark):
    import pandas as pd

    d = sf_dir(D)
    feed = pd.read_parquet(os.path.join(d, "route_feed.parquet")).drop_duplicates(
        ["file_name", "line_no", "received_at"])
    stamps = pd.to_datetime(feed["file_name"].str.extract(r"_(\d{8}_\d{6})")[0],
                            format="%Y%m%d_%H%M%S")
    want = stamps.dt.floor("h").value_counts().to_dict()
    got = {pd.Timestamp(r["window_start"]): r["lines"]
           for r in ST.stream_feed_arrivals_hourly(spark, d).collect()}
    # One delivered file per batch: lines of a batch are never behind its own watermark,
    # so every hour of this single-file feed is counted in full.
    assert got == want


def test_delivered_files_read_as_feed_rows(spark):
    from airlint.sources.files import find_delivered_file, read_delivered_files

    raw = tempfile.mkdtemp(prefix="raw-")
    base = tempfile.mkdtemp(prefix="base-")
    # Made-up delivered files: a CRLF file with a header line, and a long file that the
    # reader splits into several tasks.
    with open(os.path.join(raw, "routes_20240102_030000_0000000.dat"), "w", newline="") as f:
        f.write("Airline,Airline_ID\r\nAA,10,AAA,1,BBB,2,,0,320\r\n\"BB\",20,AAA,1,\"CCC\",3,,0,738\r\n")
    long_lines = [f"ZZ,{i},AAA,1,BBB,2,,0,{'E' * (i % 50)}" for i in range(1, 3001)]
    with open(os.path.join(base, "routes.csv"), "w") as f:
        f.write("\n".join(long_lines) + "\n")
    with open(os.path.join(base, "routes.dat"), "w") as f:
        f.write("x\n")
    assert find_delivered_file(spark, [raw, base], "routes").endswith("/routes.dat")
    assert find_delivered_file(spark, [raw], "routes") is None
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        feed = read_delivered_files(spark, [os.path.join(raw, "routes_20240102_030000_0000000.dat"),
                                            os.path.join(base, "routes.csv")])
        got = {(r["file_name"], r["line_no"]): r["line"] for r in feed.collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert ("routes_20240102_030000_0000000.dat", 1) in got, sorted(k for k in got if k[1] < 3)
    assert got[("routes_20240102_030000_0000000.dat", 1)] == "Airline,Airline_ID"
    assert got[("routes_20240102_030000_0000000.dat", 3)] == '"BB",20,AAA,1,"CCC",3,,0,738'
    assert {k[1]: v for k, v in got.items() if k[0] == "routes.csv"} == {
        i: line for i, line in enumerate(long_lines, 1)}
    from airlint.sources.feeds import scan_typed

    parsed = {r["line_no"]: r for r in scan_typed(feed, "routes").where(
        F.col("file_name") == "routes.csv").collect()}
    assert parsed[7]["Airline_ID"] == 7 and parsed[7]["Equipment"] == "E" * 7
    assert len(parsed) == 3000 and not any(r["malformed"] for r in parsed.values())


def test_create_tables_is_repeatable(spark):
    from airlint.schemas import create_tables

    where = tempfile.mkdtemp(prefix="catalog-")
    first = create_tables(spark, "repeat_ns", where)
    second = create_tables(spark, "repeat_ns", where)
    assert first == second == ["repeat_ns.airports", "repeat_ns.airlines", "repeat_ns.routes"]
    routes = spark.table("repeat_ns.routes").schema
    assert [f.name for f in routes.fields][:3] == ["Route_ID", "Airline", "Airline_ID"]
    assert dict((f.name, f.dataType.simpleString()) for f in spark.table(
        "repeat_ns.airports").schema.fields)["Latitude"] == "decimal(10,6)"
