"""Write-once folders for retried writes.

A retried step, a resumed load or a replayed stream batch never overwrites what an
earlier attempt wrote. Each attempt writes a new folder ``<base>/attempt=<id>``,
and a folder counts once it holds Spark's ``_SUCCESS`` marker. Attempts of the same
step compute the same rows, so readers take any one complete attempt per step: the
greatest attempt name, for a stable choice.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def new_attempt(base: str) -> str:
    return f"{base.rstrip('/')}/attempt={uuid.uuid4().hex}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(hpath) if s.isDirectory())


def _complete(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, f"{path.rstrip('/')}/_SUCCESS")
    return bool(fs.exists(hpath))


def committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The chosen complete attempt folder under ``base``, or None."""
    done = [p for p in _children(spark, base) if p.rsplit("/", 1)[-1].startswith("attempt=")
            and _complete(spark, p)]
    return done[-1] if done else None


def mark(spark: SparkSession, path: str) -> None:
    """Make a complete attempt the one that ``marked`` finds, until another is marked."""
    base, name = path.rsplit("/", 1)
    fs, folder = _fs(spark, f"{base}/_newest")
    fs.mkdirs(folder)
    last = max((s.getPath().getName() for s in fs.listStatus(folder)), default="0")
    turn = int(last.split("-")[0]) + 1
    fs.createNewFile(_fs(spark, f"{base}/_newest/{turn:012d}-{name}")[1])


def marked(spark: SparkSession, base: str) -> str | None:
    """The attempt under ``base`` that was marked last, or None."""
    fs, folder = _fs(spark, f"{base}/_newest")
    if not fs.exists(folder):
        return None
    last = max((s.getPath().getName() for s in fs.listStatus(folder)), default=None)
    return last and f"{base}/{last.split('-', 1)[1]}"


def publish(spark: SparkSession, rows: DataFrame, table: str, part: str) -> None:
    """Add ``rows`` to a table's folder as one part, unless it has that part already.

    They are written under a name that readers skip, and show all at once when it is changed.
    """
    fs, done = _fs(spark, f"{table}/{part}")
    if not fs.exists(done):
        hidden = f"{table}/_{part}-{uuid.uuid4().hex}"
        rows.write.parquet(hidden)
        if not fs.rename(_fs(spark, hidden)[1], done):
            raise OSError(f"could not publish {table}/{part}")


def finished_steps(spark: SparkSession, ledger: str, staging: str, step: str) -> dict[str, str]:
    """What each run that finished ``step`` staged for it, by the run's name."""
    out = {}
    for run in _children(spark, ledger):
        name = run.rsplit("/", 1)[-1]
        if committed_attempt(spark, f"{run}/{step}"):
            out[name] = committed_attempt(spark, f"{staging}/{name}/{step}")
    return out


def attempts_by_age(spark: SparkSession, base: str) -> list[tuple[int, str]]:
    """The complete attempts under ``base`` with the time each was finished, oldest first."""
    done = []
    for path in _children(spark, base):
        if path.rsplit("/", 1)[-1].startswith("attempt=") and _complete(spark, path):
            fs, marker = _fs(spark, f"{path}/_SUCCESS")
            done.append((fs.getFileStatus(marker).getModificationTime(), path))
    return sorted(done)


def named_batches(spark: SparkSession, folder: str) -> dict[str, str]:
    """The folder of each batch under ``folder``, by the batch's name."""
    names = {p: p.rsplit("/", 1)[-1] for p in _children(spark, folder)}
    return {n.removeprefix("batch="): p for p, n in names.items() if n.startswith("batch=")}


def committed_batches(spark: SparkSession, folder: str) -> dict[int, str]:
    """For every ``<folder>/batch=<n>``, its chosen complete attempt folder."""
    out = {}
    for child in _children(spark, folder):
        name = child.rsplit("/", 1)[-1]
        if name.startswith("batch="):
            chosen = committed_attempt(spark, child)
            if chosen is not None:
                out[int(name.split("=", 1)[1])] = chosen
    return out


def read_batches(
    spark: SparkSession, folder: str, before: int | None = None, upto: int | None = None
) -> DataFrame | None:
    """The complete attempts of the batches under ``folder`` (ids below ``before`` or
    up to ``upto``), with a ``batch`` column; None when there are none."""
    paths = [p for b, p in sorted(committed_batches(spark, folder).items())
             if (before is None or b < before) and (upto is None or b <= upto)]
    if not paths:
        return None
    return spark.read.option("basePath", folder).parquet(*paths).drop("attempt")
