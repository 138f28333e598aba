"""Profiles, versions, repairs and similar airports against plain Python."""

from __future__ import annotations

import os
from collections import defaultdict

import numpy as np
import pandas as pd
import pytest

from airlint.operators.nearest import nearest, pairs_in_reach
from airlint.operators.profiles import profile_columns
from airlint.operators.versions import versions
from airlint.plans.jobs import results_dir
from airlint.plans.scores import route_anomaly_scores
from airlint.schemas import AIRPORTS
from conftest import duck, sf_dir
from test_operators import plain_split
from test_scans import decimal, whole


def test_profile_of_an_empty_table(spark):
    found = profile_columns(spark.createDataFrame([], "a string, b int"), "t").collect()
    assert sorted(map(tuple, found)) == [("t", "a", 0, 0, 0, None, None, None, None, 0), ("t", "b", 0, 0, 0, None, None, None, None, None)]


def plain_versions(folder: str) -> set[tuple]:
    def value(text, column):
        kind = column.dtype.simpleString()
        if kind in ("int", "bigint"):
            return whole(text)
        return decimal(text, column.dtype.precision, column.dtype.scale) if kind.startswith("decimal") else text and text[: column.max_chars]

    rows = defaultdict(dict)
    feed = pd.read_parquet(os.path.join(folder, "airport_feed.parquet")).drop_duplicates()
    for r in feed.sort_values(["file_name", "line_no"]).itertuples():
        fields = plain_split(r.line)
        key, *values = [value(fields[i] if i < len(fields) else None, c) for i, c in enumerate(AIRPORTS.columns)]
        if key is not None:
            rows[key][r.received_at.to_pydatetime()] = tuple(values)
    for key, *values in duck(folder).execute("SELECT * FROM airports").fetchall():
        rows[key][None] = tuple(values)
    out = set()
    for key, by_time in rows.items():
        kept = []
        for since in sorted(by_time, key=lambda t: (t is not None, t)):
            if not kept or kept[-1][1] != by_time[since]:
                kept.append((since, by_time[since]))
        ends = [since for since, _ in kept[1:]] + [None]
        out |= {(key, n, *values, since, end) for n, ((since, values), end) in enumerate(zip(kept, ends), 1)}
    return out


def test_a_repeated_delivery_adds_no_version(spark):
    rows = [(1, None, "a", None), (1, 3, "a", None), (1, 4, "b", None), (1, 5, "b", None), (1, 6, "b", 1), (1, 7, "b", None), (2, 1, None, None)]
    found = versions(spark.createDataFrame(rows, "id int, at int, x string, y int"), "id", "at", ["x", "y"])
    assert sorted(map(tuple, found.collect())) == [
        (1, 1, "a", None, None, 4), (1, 2, "b", None, 4, 6), (1, 3, "b", 1, 6, 7), (1, 4, "b", None, 7, None), (2, 1, None, None, 1, None)]


def kilometres(places: np.ndarray) -> np.ndarray:
    """All distances between places given in degrees."""
    lat, lon = np.radians(places.T)[:, :, None]
    chord = np.sin((lat - lat.T) / 2) ** 2 + np.cos(lat) * np.cos(lat.T) * np.sin((lon - lon.T) / 2) ** 2
    return 2 * 6371 * np.arcsin(np.sqrt(np.minimum(chord, 1)))


def test_nearest_over_the_date_line_and_the_poles(spark):
    rows = [(1, 0.0, 180.0), (2, 0.0, -180.0), (3, 0.0, -179.9), (4, 90.0, 10.0), (5, 90.0, -70.0), (6, -80.0, 0.0), (7, None, 3.0), (8, 91.0, 3.0)]
    points = spark.createDataFrame(rows, "id int, lat double, lon double")
    found = {r.id: (r.nearest, round(r.distance_km, 3)) for r in nearest(points, "id", "lat", "lon").collect()}
    assert found == {1: (2, 0), 2: (1, 0), 3: (1, 11.119), 4: (5, 0), 5: (4, 0), 6: (3, 11119.491)}
    assert nearest(points.where("id = 6"), "id", "lat", "lon").collect() == []


def test_places_are_not_sent_whole_to_look_for_others(spark):
    places = spark.range(50).selectExpr("id", "id / 1e3 AS lat", "0D AS lon")
    pairs = pairs_in_reach(places, places, 0.2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert pairs.where("abs(id - other) = 1").count() == 98


def test_scores_tell_wrong_routes_from_sound_ones(spark):
    reviews = "SELECT Route_ID, Wrong FROM route_reviews WHERE Wrong IS NOT NULL"
    verdict = dict(duck(sf_dir("sf0.01")).execute(reviews).fetchall())
    found = route_anomaly_scores(spark, sf_dir("sf0.01")).where("held_out").collect()
    judged = [(r.score, verdict[r.Route_ID]) for r in found if r.Route_ID in verdict]
    score, wrong = np.array(judged, float).T
    assert len(judged) > 300 and ((score >= 0) & (score <= 1)).all()
    share = wrong.mean()
    assert np.mean((score - wrong) ** 2) < 0.7 * share * (1 - share)
    assert ((score > 0.5) == wrong).mean() > 0.8
