"""Key enforcement, quarantine and feed summaries against plain-Python versions."""

from __future__ import annotations

import math
import os
from datetime import datetime

import pandas as pd
import pytest

from airlint.plans import ingest as I
from airlint.schemas import TABLES
from conftest import sf_dir
from test_operators import plain_split
from test_scans import expected_rows

FEEDS = {"airports": "airport_feed", "airlines": "airline_feed", "routes": "route_feed"}


def stored_keys(folder, table):
    key = TABLES[table].key
    return set(pd.read_parquet(os.path.join(folder, f"{table}.parquet"))[key].dropna().astype(int))


def plain_primary_key(folder, table):
    """(accepted keys -> line, refused line -> (reason, winner))."""
    spec = TABLES[table]
    position = [c.name for c in spec.file_columns].index(spec.key)
    rows = expected_rows(folder, table)
    stored = stored_keys(folder, table)
    first: dict = {}
    for line in sorted(rows):
        key = rows[line][position]
        if key is not None and key not in first:
            first[key] = line
    accepted, refused = {}, {}
    for line in sorted(rows):
        key = rows[line][position]
        if key is None:
            refused[line] = ("null_key", None)
        elif key in stored:
            refused[line] = ("stored", None)
        elif first[key] != line:
            refused[line] = ("repeated", first[key])
        else:
            accepted[key] = line
    return accepted, refused


@pytest.mark.parametrize("table", ["airports", "airlines"])
def test_primary_key_matches_plain_version(spark, table):
    d = sf_dir("odd")
    accepted, refused = plain_primary_key(d, table)
    key = TABLES[table].key
    run = {"airports": (I.enforce_primary_key_airports, I.airport_key_conflicts),
           "airlines": (I.enforce_primary_key_airlines, I.airline_key_conflicts)}[table]
    got_acc = {r[key]: (r["file_name"], r["line_no"]) for r in run[0](spark, d).collect()}
    assert got_acc == accepted
    got_ref = {(r["file_name"], r["line_no"]): (
        r["reason"], None if r["winner_file"] is None else (r["winner_file"], r["winner_line"]))
        for r in run[1](spark, d).collect()}
    assert got_ref == refused


def test_foreign_keys_and_ids_match_plain_version(spark):
    d = sf_dir("odd")
    airports = stored_keys(d, "airports") | set(plain_primary_key(d, "airports")[0])
    airlines = stored_keys(d, "airlines") | set(plain_primary_key(d, "airlines")[0])
    routes = expected_rows(d, "routes")
    names = [c.name for c in TABLES["routes"].file_columns]
    ai, si, di = (names.index(c) for c in ("Airline_ID", "Source_airport_ID",
                                            "Destination_airport_ID"))
    accepted, rejected = [], {}
    for line in sorted(routes):
        r = routes[line]
        bad = (r[ai] is not None and r[ai] not in airlines,
               r[si] is not None and r[si] not in airports,
               r[di] is not None and r[di] not in airports)
        if any(bad):
            rejected[line] = bad
        else:
            accepted.append(line)
    got = sorted((r["file_name"], r["line_no"]) for r in
                 I.enforce_foreign_keys_routes(spark, d).collect())
    assert got == accepted
    got_rej = {(r["file_name"], r["line_no"]): (r["bad_airline"], r["bad_source"],
                                                r["bad_destination"])
               for r in I.rejected_routes(spark, d).collect()}
    assert got_rej == rejected
    top = int(pd.read_parquet(os.path.join(d, "routes.parquet"))["Route_ID"].max())
    ids = {(r["file_name"], r["line_no"]): r["Route_ID"]
           for r in I.assign_route_ids(spark, d).collect()}
    assert ids == {line: top + k for k, line in enumerate(accepted, 1)}


def test_malformed_lines_and_file_summary_match_plain_version(spark):
    d = sf_dir("odd")
    want_bad, want_files = {}, {}
    for table, feed_name in FEEDS.items():
        spec = TABLES[table]
        width = len(spec.file_columns)
        feed = pd.read_parquet(os.path.join(d, f"{feed_name}.parquet"))
        latest = feed.sort_values(["received_at", "line"]).groupby(
            ["file_name", "line_no"], as_index=False).last()
        rows = expected_rows(d, table)
        for r in latest.itertuples():
            count = len(plain_split(r.line))
            key_null = (not spec.generated_key) and rows[(r.file_name, r.line_no)][0] is None
            if count != width or key_null:
                want_bad[(table, r.file_name, r.line_no)] = (
                    count, "field_count" if count != width else "bad_key", r.line)
        for name, g in feed.groupby("file_name"):
            stamp = pd.Timestamp(datetime.strptime(name.split("_")[1] + name.split("_")[2],
                                                   "%Y%m%d%H%M%S"))
            malformed = sum(1 for (f, _), v in rows.items() if f == name and v[-1])
            want_files[(table, name)] = (
                g["received_at"].nunique(), g["line_no"].nunique(),
                len(g) - len(g.drop_duplicates(["line_no", "received_at"])), malformed,
                math.floor((g["received_at"].min() - stamp).total_seconds()))
    got_bad = {(r["feed"], r["file_name"], r["line_no"]): (r["field_count"], r["reason"], r["line"])
               for r in I.malformed_feed_lines(spark, d).collect()}
    assert got_bad == want_bad
    got_files = {(r["feed"], r["file_name"]): (r["deliveries"], r["lines"], r["repeated_rows"],
                                                r["malformed"], r["delay_seconds"])
                 for r in I.feed_file_summary(spark, d).collect()}
    assert got_files == want_files
