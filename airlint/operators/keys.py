"""Primary- and foreign-key enforcement for loads, as whole-table operators.

A load keeps one row per new key: the first in file order, never one that would
override a stored row. The winner of each key is found with a grouped ``min`` of
(file_name, line_no), which Spark combines map-side, so a key repeated on a third
of the rows costs one small row per partition. Foreign keys are checked against
the distinct unmatched key values of the child, a short list that Spark can
broadcast, so the child rows are flagged without a shuffle join to each parent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlint.operators.sequence import number_rows
from airlint.session import new_run_dir

FILE_ORDER = ["file_name", "line_no"]


def latest_delivery(feed: DataFrame) -> DataFrame:
    """One row per (file_name, line_no): the line of its latest delivery.

    Rows equal in (file_name, line_no, received_at) are exact copies, so the maximum
    of (received_at, line) picks the latest delivery deterministically.
    """
    latest = feed.groupBy(*FILE_ORDER).agg(
        F.max(F.struct("received_at", "line")).alias("_latest")
    )
    return latest.select(
        *FILE_ORDER, F.col("_latest.line").alias("line"),
        F.col("_latest.received_at").alias("received_at"),
    )


@dataclass
class KeyedLoad:
    accepted: DataFrame
    rejected: DataFrame


def enforce_primary_key(parsed: DataFrame, key: str, stored: DataFrame) -> KeyedLoad:
    """Split parsed rows into those a primary key admits and those it refuses.

    A row is accepted when its key is not null, no stored row has it, and no parsed
    row with it comes earlier in (file_name, line_no) order. Refused rows get a
    ``reason`` (``null_key``, ``stored`` or ``repeated``) and, when repeated, the
    ``winner_file`` and ``winner_line`` of the earliest row with the key.

    The per-key winners are one row per key; rows meet them in one join on the key,
    which Spark broadcasts when the winners are small and otherwise shuffles, with
    adaptive execution splitting the partition of a key held by many rows.
    """
    winners = (
        parsed.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(F.struct(*FILE_ORDER)).alias("_first"))
    )
    stored_keys = stored.select(key).distinct().withColumn("_stored", F.lit(True))
    info = winners.join(stored_keys, key, "left").select(
        key,
        F.col("_first.file_name").alias("_wfile"),
        F.col("_first.line_no").alias("_wline"),
        F.coalesce("_stored", F.lit(False)).alias("_stored"),
    )
    # With a second join column, Spark can't reuse the partitions that the winners were
    # grouped in. It splits a hot key only in a shuffle made for the join itself.
    spread = F.xxhash64(key).alias("_spread")
    classified = parsed.select("*", spread).join(info.select("*", spread), [key, "_spread"], "left").select(
        *parsed.columns, "_wfile", "_wline", "_stored")
    is_winner = (F.col("file_name") == F.col("_wfile")) & (F.col("line_no") == F.col("_wline"))
    reason = (
        F.when(F.col(key).isNull(), "null_key")
        .when(F.col("_stored"), "stored")
        .when(~is_winner, "repeated")
    )
    classified = classified.withColumn("reason", reason)
    helper = ["_wfile", "_wline", "_stored"]
    accepted = classified.where(F.col("reason").isNull()).drop(*helper, "reason")
    rejected = classified.where(F.col("reason").isNotNull()).select(
        *parsed.columns,
        "reason",
        F.when(F.col("reason") == "repeated", F.col("_wfile")).alias("winner_file"),
        F.when(F.col("reason") == "repeated", F.col("_wline")).alias("winner_line"),
    )
    return KeyedLoad(accepted, rejected)


def flag_unmatched(
    child: DataFrame, refs: Sequence[tuple[str, DataFrame, str]], store: bool = False
) -> DataFrame:
    """Add, per (fk, parent keys, flag), a flag true when ``fk`` is non-null and matches
    no parent key.

    The distinct non-null keys of all references are gathered in one aggregate pass
    over the child and checked against the parents once; only the unmatched keys,
    usually a short list, are joined back to the child rows. Adaptive execution
    broadcasts that list when its measured size allows. A parent used by several
    references is read once. With ``store`` the list is written first, so that its size
    is known before the join and a stored child is not shuffled for it.
    """
    used = child.select(
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("ref"), F.col(fk).cast("bigint").alias("key"))
                      for i, (fk, _, _) in enumerate(refs)])
        ).alias("k")
    ).select("k.ref", "k.key").where(F.col("key").isNotNull()).distinct()
    by_parent: dict[int, tuple[DataFrame, list[int]]] = {}
    for i, (_, parent, _) in enumerate(refs):
        by_parent.setdefault(id(parent), (parent, []))[1].append(i)
    known = None
    for parent, ref_ids in by_parent.values():
        keys = parent.select(
            F.explode(F.array(*[F.lit(i) for i in ref_ids])).alias("ref"),
            F.col(parent.columns[0]).cast("bigint").alias("key"),
        )
        known = keys if known is None else known.unionByName(keys)
    unmatched = used.join(known, ["ref", "key"], "left_anti")
    if store:
        path = new_run_dir(child.sparkSession, "unmatched-keys")
        unmatched.write.parquet(path)
        unmatched = child.sparkSession.read.parquet(path)
    out = child
    for i, (fk, _, flag) in enumerate(refs):
        bad = unmatched.where(F.col("ref") == i).select(
            F.col("key").alias(f"_bad_{i}"), F.lit(True).alias(f"_hit_{i}"))
        out = out.join(bad, out[fk] == bad[f"_bad_{i}"], "left")
        out = out.withColumn(flag, F.coalesce(f"_hit_{i}", F.lit(False))).drop(
            f"_bad_{i}", f"_hit_{i}")
    return out


ROUTE_REFERENCES = (
    ("Airline_ID", "bad_airline"),
    ("Source_airport_ID", "bad_source"),
    ("Destination_airport_ID", "bad_destination"),
)


def enforce_foreign_keys(
    routes: DataFrame, airports: DataFrame, airlines: DataFrame
) -> KeyedLoad:
    """Admit routes whose airline and airport IDs are each null or present in the parents.

    Repeated routes are all kept. Refused routes carry ``bad_airline``,
    ``bad_source`` and ``bad_destination`` flags, at least one of them true.
    """
    airport_keys = airports.select("Airport_ID")
    airline_keys = airlines.select("Airline_ID")
    parents = {"Airline_ID": airline_keys, "Source_airport_ID": airport_keys,
               "Destination_airport_ID": airport_keys}
    flagged = flag_unmatched(
        routes, [(fk, parents[fk], flag) for fk, flag in ROUTE_REFERENCES], store=True
    )
    flags = [flag for _, flag in ROUTE_REFERENCES]
    bad: Column = F.greatest(*[F.col(f) for f in flags])
    return KeyedLoad(flagged.where(~bad).drop(*flags), flagged.where(bad))


def assign_ids(rows: DataFrame, name: str, after: Column) -> DataFrame:
    """Number rows in (file_name, line_no) order as ``after`` + 1, + 2, ... without gaps."""
    return number_rows(rows, order=FILE_ORDER, position=name, start=after)


def max_id(stored: DataFrame, key: str) -> Column:
    """The largest stored key, 0 for an empty table, as a scalar subquery."""
    return stored.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint")).scalar()
