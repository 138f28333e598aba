"""Stored tables opened again by a later session. All rows are made up for the tests."""

from __future__ import annotations

from airlint.plans.history import HISTORY
from airlint.sources.tables import TableSet, read_table

RUN = "Anomaly_Type string, Count long, Run_Timestamp string, Run_ID string"


def _run(spark, run_id):
    return spark.createDataFrame([("missing_airlines", 1, "2024-01-01", run_id)], RUN)


def _ids(tables):
    return sorted(r.Run_ID for r in tables.read(HISTORY).collect())


def test_each_opening_sees_the_runs_logged_before(spark, tmp_path):
    _run(spark, "old").write.parquet(f"{tmp_path}/start/{HISTORY}.parquet")
    for run in "ab":
        tables = TableSet.open(spark, f"{tmp_path}/kept", [HISTORY], f"{tmp_path}/start")
        tables.append(HISTORY, _run(spark, run), f"run-{run}")
    again = TableSet.open(spark, f"{tmp_path}/kept", [HISTORY], f"{tmp_path}/start")
    assert _ids(again) == ["a", "b", "old"]
    assert [r.Run_ID for r in read_table(spark, f"{tmp_path}/start", HISTORY).collect()] == ["old"]


def test_a_repeated_batch_counts_once_and_a_replacement_ends_what_came_before(spark, tmp_path):
    tables = TableSet.open(spark, str(tmp_path), [HISTORY])
    assert _ids(tables) == []
    tables.append(HISTORY, _run(spark, "a"), "run-a")
    tables.append(HISTORY, _run(spark, "a"), "run-a")
    assert _ids(TableSet.open(spark, str(tmp_path), [HISTORY])) == ["a"]
    tables.overwrite(HISTORY, _run(spark, "new"))
    tables.append(HISTORY, _run(spark, "b"), "run-b")
    assert _ids(TableSet.open(spark, str(tmp_path), [HISTORY])) == ["b", "new"]
