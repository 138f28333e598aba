"""Typed feed scans against an independent Python reading of every delivered line."""

from __future__ import annotations

import os
import re
from decimal import ROUND_HALF_UP, Decimal

import pandas as pd
import pytest

from airlint.plans import ingest as I
from airlint.schemas import TABLES
from conftest import sf_dir
from test_operators import plain_split

WHOLE = re.compile(r"^[+-]?[0-9]+(\.0+)?$")
DECIMAL = re.compile(r"^[+-]?[0-9]+(\.[0-9]+)?$")


def whole(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not WHOLE.match(t):
        return None
    v = int(t.split(".")[0])
    return v if -(2**31) <= v <= 2**31 - 1 else None


def decimal(text, precision, scale):
    if text is None:
        return None
    t = text.strip(" ")
    if not DECIMAL.match(t):
        return None
    v = Decimal(t).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP)
    return v if abs(v) < Decimal(10) ** (precision - scale) else None


def expected_rows(folder: str, table: str) -> dict:
    spec = TABLES[table]
    feed = pd.read_parquet(os.path.join(folder, {"airports": "airport_feed",
                                                 "airlines": "airline_feed",
                                                 "routes": "route_feed"}[table] + ".parquet"))
    latest = feed.sort_values(["received_at", "line"]).groupby(
        ["file_name", "line_no"], as_index=False).last()
    out = {}
    cols = spec.file_columns
    for r in latest.itertuples():
        fields = plain_split(r.line)
        values = []
        for i, c in enumerate(cols):
            text = fields[i] if i < len(fields) else None
            kind = c.dtype.simpleString()
            if kind in ("bigint", "int"):
                values.append(whole(text))
            elif kind.startswith("decimal"):
                values.append(decimal(text, c.dtype.precision, c.dtype.scale))
            else:
                values.append(text if text is None or c.max_chars is None
                              else text[: c.max_chars])
        out[(r.file_name, int(r.line_no))] = (*values, len(fields) != len(cols))
    return out


@pytest.mark.parametrize("table", ["airports", "airlines", "routes"])
@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_typed_scan_matches_plain_reading(spark, table, folder):
    d = sf_dir(folder)
    scan = {"airports": I.scan_typed_airports, "airlines": I.scan_typed_airlines,
            "routes": I.scan_typed_routes}[table]
    got = {(r[0], r[1]): tuple(r[2:]) for r in scan(spark, d).collect()}
    want = expected_rows(d, table)
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert got[key] == row, (key, got[key], row)
