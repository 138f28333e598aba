"""End-to-end jobs: the check runners, the report, the validation cycle and a full run.

Each job writes its results under a run folder in the shared checkpoint folder and
returns a small status or summary table. A failing check writes an error output
and the job carries on with the next one.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlint.operators import summary as S
from airlint.operators.checks import duplicates, incomplete, orphans
from airlint.operators.history import stamp
from airlint.operators.stats import group_counts, rank_by_count, sigma_outliers
from airlint.plans.common import ROUTE_KEYS, Network, rounded
from airlint.plans.history import HISTORY
from airlint.plans.loading import STEPS, _feeds, load_feeds
from airlint.plans.ranking import chart_series, top_airlines_of
from airlint.plans.summary import RUN_INSTANT
from airlint.schemas import ANOMALY_TYPES, create_tables
from airlint.session import lasting_dir, new_run_dir, path_exists
from airlint.sources.feeds import scan_typed
from airlint.sources.results import read_result, write_named, write_result
from airlint.sources.tables import TableSet, read_catalog_table, read_table, table_path

STATUS_SCHEMA = T.StructType(
    [
        T.StructField("check", T.StringType(), False),
        T.StructField("status", T.StringType(), False),
        T.StructField("rows", T.LongType(), True),
        T.StructField("error", T.StringType(), True),
    ]
)
SUMMARY_SCHEMA = T.StructType(
    [T.StructField("Anomaly_Type", T.StringType(), False), T.StructField("Count", T.LongType())]
)


def _message(exc: BaseException) -> str:
    return str(exc).strip() or type(exc).__name__


def run_checks(
    spark: SparkSession, checks: dict[str, Callable[[], DataFrame]], out_dir: str, fmt: str = "csv"
) -> DataFrame:
    """Build, write and count each check in turn; a failure is recorded and the rest run.

    A check fails at plan time (for example a missing column) or while its rows are
    written, and both are caught. A failed check gets a ``<check>_error`` output. Results are
    found by the check's name, the newest complete one at a time (``read_named``).
    """
    outcomes = []
    for name, build in checks.items():
        try:
            rows, _ = write_named(build(), out_dir, name, fmt)
            outcomes.append((name, "ok", rows, None))
        except Exception as exc:
            msg = _message(exc)
            error = spark.createDataFrame([(msg,)], "error string")
            write_named(error, out_dir, f"{name}_error", fmt)
            outcomes.append((name, "failed", None, msg))
    return spark.createDataFrame(outcomes, STATUS_SCHEMA)


def basic_check_builders(n: Network) -> dict[str, Callable[[], DataFrame]]:
    return {
        "missing_source_airports": lambda: orphans(
            n.routes, n.airports, "Source_airport_ID", "Airport_ID"),
        "missing_destination_airports": lambda: orphans(
            n.routes, n.airports, "Destination_airport_ID", "Airport_ID"),
        "missing_airlines": lambda: orphans(n.routes, n.airlines, "Airline_ID", "Airline_ID"),
        "duplicate_routes": lambda: duplicates(n.routes, ROUTE_KEYS),
        "incomplete_routes": lambda: incomplete(n.routes, ROUTE_KEYS),
    }


def window_check_builders(n: Network) -> dict[str, Callable[[], DataFrame]]:
    def outliers():
        counts = group_counts(n.routes, "Source_airport_ID", "total_routes")
        return rounded(sigma_outliers(counts, "total_routes"), ["avg_routes", "std_routes"])

    def ranking():
        counts = group_counts(n.routes, "Airline_ID", "route_count")
        return rank_by_count(counts, "route_count", "airline_rank").select(
            "Airline_ID", "route_count", "airline_rank")

    return {"outlier_airports": outliers, "airline_rank": ranking}


def _stored(spark: SparkSession, data_dir: str) -> Network:
    return Network(*(read_table(spark, data_dir, t) for t in ("routes", "airports", "airlines")))


def results_dir(spark: SparkSession, data_dir: str) -> str:
    """Where the jobs on a data folder leave their results, by name."""
    return lasting_dir(spark, "results", data_dir)


def basic_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, write and count the five basic checks over the stored tables."""
    return run_checks(spark, basic_check_builders(_stored(spark, data_dir)), results_dir(spark, data_dir))


def window_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run, write and count the outlier-airport and airline-ranking analyses."""
    return run_checks(spark, window_check_builders(_stored(spark, data_dir)), results_dir(spark, data_dir))


def _summary_by_parts(n: Network, file_rules: bool) -> DataFrame:
    """The summary with each count computed on its own, so one failing count is null
    while the others are still reported."""
    spark = n.routes.sparkSession
    null_keys = "drop" if file_rules else "keep"
    parts = {
        "missing_source_airports": lambda: orphans(
            n.routes, n.airports, "Source_airport_ID", "Airport_ID").count(),
        "missing_destination_airports": lambda: orphans(
            n.routes, n.airports, "Destination_airport_ID", "Airport_ID").count(),
        "missing_airlines": lambda: orphans(
            n.routes, n.airlines, "Airline_ID", "Airline_ID").count(),
        "duplicate_routes": lambda: duplicates(n.routes, ROUTE_KEYS, null_keys=null_keys).count(),
        "incomplete_routes": lambda: incomplete(n.routes, ROUTE_KEYS).count(),
        "outlier_airports": lambda: sigma_outliers(
            group_counts(n.routes, "Source_airport_ID", "total_routes", null_keys),
            "total_routes").count(),
    }
    rows = []
    for name in ANOMALY_TYPES:
        try:
            rows.append((name, int(parts[name]())))
        except Exception:
            rows.append((name, None))
    return spark.createDataFrame(rows, SUMMARY_SCHEMA)


def write_report(n: Network, out_dir: str, file_rules: bool = False) -> DataFrame:
    """Write the summary, the top-ten airlines and both chart series; return the summary
    as written. The summary is computed once and read back from its output."""
    spark = n.routes.sparkSession
    try:
        _, path = write_named(S.anomaly_summary(n.routes, n.airports, n.airlines, file_rules), out_dir, "anomaly_summary")
    except Exception:
        _, path = write_named(_summary_by_parts(n, file_rules), out_dir, "anomaly_summary")
    summary = read_result(spark, path, SUMMARY_SCHEMA)
    top = top_airlines_of(n.routes, "dense" if file_rules else "rank")
    write_named(top, out_dir, "top_airlines")
    write_named(S.summary_series(summary), out_dir, "summary_series")
    write_named(chart_series(top), out_dir, "top_airlines_series")
    return summary


def _parsed_network(spark: SparkSession, data_dir: str) -> Network:
    feeds = _feeds(spark, data_dir)
    routes = scan_typed(feeds["routes"], "routes")
    airports = scan_typed(feeds["airports"], "airports").where(F.col("Airport_ID").isNotNull())
    airlines = scan_typed(feeds["airlines"], "airlines").where(F.col("Airline_ID").isNotNull())
    return Network(routes, airports, airlines)


def choose_source(
    spark: SparkSession, data_dir: str, namespace: str | None = None
) -> tuple[str, Network]:
    """The stored tables when all three can be read (from the catalog ``namespace``
    when given, else from ``data_dir``), otherwise the delivered files. Chosen once,
    so a report never mixes the two."""
    try:
        if namespace is not None:
            stored = Network(*(read_catalog_table(spark, namespace, t)
                               for t in ("routes", "airports", "airlines")))
        else:
            stored = _stored(spark, data_dir)
        for df in (stored.routes, stored.airports, stored.airlines):
            df.schema
        return "tables", stored
    except Exception:
        return "files", _parsed_network(spark, data_dir)


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report from one chosen source; returns the six-row summary."""
    source, n = choose_source(spark, data_dir)
    return write_report(n, results_dir(spark, data_dir), file_rules=source == "files")


def anomaly_report_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary straight from the delivered files, with the file path's rules:
    duplicates and outliers without null keys, dense top ten."""
    n = _parsed_network(spark, data_dir)
    return write_report(n, lasting_dir(spark, "results_from_files", data_dir), file_rules=True)


def validation_cycle_on(
    tables: TableSet, out_dir: str, at: datetime, run_id: str | None = None
) -> DataFrame:
    """Report on ``tables``, stamp the summary, append it to the history; return the
    stamped rows as appended."""
    n = Network(tables.read("routes"), tables.read("airports"), tables.read("airlines"))
    summary = write_report(n, out_dir)
    stamped = stamp(summary, at, run_id)
    batch = run_id or at.strftime("%Y%m%dT%H%M%SZ")
    path = tables.append(HISTORY, stamped, f"run-{batch}")
    return tables.spark.read.parquet(path).select(
        "Anomaly_Type", "Count", "Run_Timestamp", "Run_ID"
    )


def validation_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, stamp with one run instant, append to the lasting history, return the stamped rows."""
    root = lasting_dir(spark, "validation_cycle", data_dir)
    tables = TableSet.open(spark, root, [*STEPS, HISTORY], data_dir)
    return validation_cycle_on(tables, results_dir(spark, data_dir), RUN_INSTANT)


def full_validation_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create tables, load the delivered files with key enforcement, run every check and
    the report, and log the run. A failed step is reported and later steps still run."""
    root = new_run_dir(spark, "full_validation_run")
    snapshot = {t: table_path(data_dir, t) for t in (*STEPS, HISTORY)}
    tables = TableSet(
        spark, root, {t: [p] for t, p in snapshot.items() if path_exists(spark, p)}
    )
    out = f"{root}/outputs"
    steps = []

    def step(name: str, action: Callable[[], object]) -> None:
        try:
            action()
            steps.append((name, "ok", None))
        except Exception as exc:
            steps.append((name, "failed", _message(exc)))

    def current() -> Network:
        return Network(tables.read("routes"), tables.read("airports"), tables.read("airlines"))

    step("create_tables", lambda: create_tables(spark, "airlint", f"{root}/catalog"))
    step("load_tables", lambda: load_feeds(spark, tables, _feeds(spark, data_dir), "full").counts
         .write.parquet(f"{out}/load_counts"))
    step("basic_checks", lambda: run_checks(spark, basic_check_builders(current()), out)
         .write.parquet(f"{out}/basic_checks_status"))
    step("window_checks", lambda: run_checks(spark, window_check_builders(current()), out)
         .write.parquet(f"{out}/window_checks_status"))
    step("anomaly_report", lambda: write_report(current(), f"{out}/report"))
    result: dict[str, DataFrame] = {}
    step("validation_cycle",
         lambda: result.setdefault("run", validation_cycle_on(tables, f"{out}/cycle", RUN_INSTANT)))
    spark.createDataFrame(steps, "step string, status string, error string").write.parquet(
        f"{out}/steps")
    if "run" in result:
        return result["run"]
    return spark.createDataFrame([], "Anomaly_Type string, Count bigint, Run_Timestamp string, "
                                     "Run_ID string")


def export_check_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each basic and window check result as headered CSV, read it back with the
    same schema and report per check the rows written and whether they round-trip."""
    from airlint.sources.results import same_rows

    out = new_run_dir(spark, "export_check_csv")
    n = _stored(spark, data_dir)
    builders = {**basic_check_builders(n), **window_check_builders(n)}
    parts = []
    for name, build in builders.items():
        result = build()
        path = f"{out}/{name}"
        written = write_result(result, path, "csv")
        back = read_result(spark, path, result.schema, "csv")
        parts.append(
            same_rows(result, back).select(
                F.lit(name).alias("check"), F.lit(written).cast("bigint").alias("written"),
                "rows", "round_trip_equal")
        )
    outcome = parts[0]
    for p in parts[1:]:
        outcome = outcome.unionByName(p)
    return outcome
