"""Each query against its SQL statement run on DuckDB over the same Parquet tables."""

from __future__ import annotations

import pytest
from airlint.plans import summary as S
from conftest import assert_same, duck, sf_dir


def test_summary_at_all_scales(spark):
    for folder in ("sf0.001", "sf0.01", "sf0.1"):
        d = sf_dir(folder)
        assert_same(S.anomaly_summary(spark, d), duck(d), S.ANOMALY_SUMMARY_SQL)
