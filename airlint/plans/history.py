"""The validation history: appending runs and reading it back per run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from airlint.operators import history as H
from airlint.plans.summary import RUN_INSTANT, STAMP_RUN_SQL, stamp_run
from airlint.session import lasting_dir
from airlint.sources.tables import TableSet, read_table

HISTORY = "validation_history"


def history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, HISTORY)


def append_run(tables: TableSet, stamped: DataFrame, run_id: str) -> DataFrame:
    """Append six stamped rows to the history as a new batch; return the whole history."""
    tables.append(HISTORY, stamped, f"run-{run_id}")
    return tables.read(HISTORY)


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the stamped current summary to the history and return the whole new
    history: every old row unchanged plus six. Old files are not rewritten. Later runs find
    the appended rows; a run that is repeated counts once."""
    tables = TableSet.open(spark, lasting_dir(spark, "append_history", data_dir), [HISTORY], data_dir)
    return append_run(tables, stamp_run(spark, data_dir), H.run_stamp(RUN_INSTANT)[1])


def latest_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct summary rows of the most recent logged run."""
    return H.latest_run(history(spark, data_dir))


def history_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and anomaly type: the count and its change from the previous run."""
    return H.deltas(history(spark, data_dir))


def history_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per logged run: rows, checks, failed checks, repeats and total count."""
    return H.run_status(history(spark, data_dir))


LATEST_RUN_SUMMARY_SQL = """
SELECT DISTINCT Anomaly_Type, Count, Run_Timestamp, Run_ID FROM validation_history
WHERE Run_Timestamp = (SELECT max(Run_Timestamp) FROM validation_history)
"""

HISTORY_DELTAS_SQL = """
WITH d AS (SELECT DISTINCT Run_Timestamp, Run_ID, Anomaly_Type, Count FROM validation_history),
p AS (SELECT Anomaly_Type, Run_Timestamp, Count FROM d
      QUALIFY ROW_NUMBER() OVER (PARTITION BY Anomaly_Type, Run_Timestamp
                                 ORDER BY Run_ID DESC NULLS LAST, Count DESC NULLS LAST) = 1),
l AS (SELECT Anomaly_Type, Run_Timestamp,
             lag(Count) OVER (PARTITION BY Anomaly_Type ORDER BY Run_Timestamp) AS previous_count
      FROM p)
SELECT d.Run_Timestamp, d.Run_ID, d.Anomaly_Type, d.Count, l.previous_count,
       d.Count - l.previous_count AS change
FROM d JOIN l USING (Anomaly_Type, Run_Timestamp)
"""

HISTORY_RUN_STATUS_SQL = """
WITH c AS (SELECT Run_Timestamp, Run_ID, Anomaly_Type, Count, COUNT(*) AS k
           FROM validation_history GROUP BY ALL)
SELECT Run_Timestamp, Run_ID, SUM(k)::BIGINT AS rows, COUNT(DISTINCT Anomaly_Type) AS checks,
       COUNT(DISTINCT CASE WHEN Count IS NULL THEN Anomaly_Type END) AS failed_checks,
       MAX(k) > 1 AS logged_twice, COALESCE(SUM(Count * k), 0)::BIGINT AS total_count
FROM c GROUP BY Run_Timestamp, Run_ID
"""

APPEND_HISTORY_SQL = f"""
SELECT Anomaly_Type, Count, Run_Timestamp, Run_ID FROM validation_history
UNION ALL
SELECT * FROM ({STAMP_RUN_SQL}) s
"""
