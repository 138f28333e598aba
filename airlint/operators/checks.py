"""Data-quality checks over a fact table and its parents.

Orphans are found with a left anti join against the parent's key column, so a
null foreign key, which matches nothing, is always reported, and repeated parent
keys make no difference. Spark broadcasts the parent keys when their measured
size is under the broadcast threshold and otherwise shuffles both sides, with
adaptive execution splitting a hot foreign key.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlint.operators.stats import group_counts


def orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str) -> DataFrame:
    """Child rows whose ``fk`` is null or equals no parent ``pk``. Child columns only."""
    keys = parent.select(F.col(pk).alias("_parent_key"))
    return child.join(keys, child[fk] == keys["_parent_key"], "left_anti")


def any_null(columns: Sequence[str]) -> Column:
    return reduce(or_, [F.col(c).isNull() for c in columns])


def incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where any of ``columns`` is null; other columns are not checked."""
    return df.where(any_null(columns))


def duplicates(
    df: DataFrame, keys: Sequence[str], name: str = "dup_count", null_keys: str = "keep"
) -> DataFrame:
    """Key combinations seen on more than one row, with their row count.

    With ``null_keys="keep"`` nulls group together; ``"drop"`` leaves out rows with
    a null key first.
    """
    return group_counts(df, keys, name, null_keys).where(F.col(name) > 1)


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
    """Join on ``keys`` treating nulls as equal; the result keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    out = left.join(r, cond, how)
    if how in ("left_anti", "left_semi"):
        return out
    return out.drop(*[f"_r_{k}" for k in keys])
