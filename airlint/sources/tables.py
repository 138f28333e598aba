"""Reading stored tables, and a table set that loads append to.

A stored table is a set of Parquet locations: the snapshot it started from plus
the folders later loads appended to. Appending writes new files only, so a load
never rewrites what is already stored, however large.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from airlint.schemas import FEED_SCHEMA, HISTORY_SCHEMA, TABLES

_SCHEMAS: dict[str, T.StructType] = {
    **{name: spec.struct for name, spec in TABLES.items()},
    "airport_feed": FEED_SCHEMA,
    "airline_feed": FEED_SCHEMA,
    "route_feed": FEED_SCHEMA,
    "validation_history": HISTORY_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns in order, cast to the declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_parquet(spark: SparkSession, paths: list[str] | str, name: str) -> DataFrame:
    """Read Parquet files of a known table and conform them to its declared schema."""
    if isinstance(paths, str):
        paths = [paths]
    return conform(spark.read.parquet(*paths), _SCHEMAS[name])


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``."""
    return read_parquet(spark, table_path(root, name), name)


def read_catalog_table(spark: SparkSession, namespace: str, name: str) -> DataFrame:
    """Read table ``name`` registered in the session catalog under ``namespace``."""
    return conform(spark.table(f"`{namespace}`.`{name}`"), _SCHEMAS[name])


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], _SCHEMAS[name])


@dataclass
class TableSet:
    """Stored tables as lists of Parquet locations, with a folder that writes go to.

    ``append`` writes one batch of a table to a new folder
    ``<write_root>/<name>/batch=<id>/attempt=<uuid>``; retrying the batch writes a new
    attempt that replaces the earlier one in this table set, and nothing written is
    ever removed. ``overwrite`` points the table at one new folder instead. Reads see
    the snapshot locations plus one folder per appended batch.
    """

    spark: SparkSession
    write_root: str
    locations: dict[str, list[str]] = field(default_factory=dict)
    batches: dict[str, dict[str, str]] = field(default_factory=dict)

    @classmethod
    def from_snapshot(
        cls, spark: SparkSession, snapshot_root: str, write_root: str, names: list[str]
    ) -> TableSet:
        return cls(spark, write_root, {n: [table_path(snapshot_root, n)] for n in names})

    @classmethod
    def open(
        cls, spark: SparkSession, write_root: str, names: list[str], snapshot_root: str | None = None
    ) -> TableSet:
        """The tables as earlier sessions left them in ``write_root``.

        ``snapshot_root`` is the one that the set was started from, if any. The newest
        ``overwrite`` of a table takes its place, and that of all batches before it.
        """
        from airlint.sources.attempts import attempts_by_age, named_batches

        tables = cls(spark, write_root)
        for name in names:
            if snapshot_root:
                tables.locations[name] = [table_path(snapshot_root, name)]
            replaced_at = -1
            for replaced_at, path in attempts_by_age(spark, f"{tables.target(name)}/replaced")[-1:]:
                tables.locations[name] = [path]
            for batch, folder in named_batches(spark, tables.target(name)).items():
                for at, path in attempts_by_age(spark, folder)[-1:]:
                    if at > replaced_at:
                        tables.adopt(name, batch, path)
        return tables

    def read(self, name: str, without_batch: str | None = None) -> DataFrame:
        """All rows of a table; ``without_batch`` leaves out one appended batch, so a
        retried load step sees the table as it was before its own first attempt."""
        paths = list(self.locations.get(name) or [])
        paths += [p for b, p in sorted((self.batches.get(name) or {}).items())
                  if b != without_batch]
        if not paths:
            return empty_table(self.spark, name)
        frames = [conform(self.spark.read.parquet(p), _SCHEMAS[name]) for p in paths]
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def target(self, name: str) -> str:
        return f"{self.write_root.rstrip('/')}/{name}"

    def append(self, name: str, rows: DataFrame, batch: str) -> str:
        """Write one batch to a new attempt folder and use it for ``batch``."""
        from airlint.sources.attempts import new_attempt

        path = new_attempt(f"{self.target(name)}/batch={batch}")
        conform(rows, _SCHEMAS[name]).write.mode("errorifexists").parquet(path)
        self.adopt(name, batch, path)
        return path

    def adopt(self, name: str, batch: str, path: str) -> None:
        """Use an already written batch folder (for example after a restart)."""
        self.batches.setdefault(name, {})[batch] = path

    def overwrite(self, name: str, rows: DataFrame) -> str:
        """Point the table at one new folder holding ``rows``; earlier data stays on storage."""
        from airlint.sources.attempts import new_attempt

        path = new_attempt(f"{self.target(name)}/replaced")
        conform(rows, _SCHEMAS[name]).write.mode("errorifexists").parquet(path)
        self.locations[name] = [path]
        self.batches[name] = {}
        return path
