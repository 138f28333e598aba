"""Mending foreign keys by the code text that stands beside them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from airlint.operators.keys import flag_unmatched

#: Texts that stand for no code.
NO_CODE = ("", "-", "N/A")


@dataclass(frozen=True)
class Reference:
    """A foreign key, the code beside it, and the parents with their key and code columns."""

    name: str
    key: str
    code: str
    parents: DataFrame
    parent_key: str
    parent_codes: Sequence[str] = ("IATA", "ICAO")


def _by_code(ref: Reference) -> DataFrame:
    """For each code how many parents have it, and one of them."""
    codes = F.array_distinct(F.array(*ref.parent_codes))
    held = ref.parents.select(F.explode(codes).alias("code"), F.col(ref.parent_key).cast("long").alias("id"))
    held = held.where(F.col("code").isNotNull() & ~F.col("code").isin(*NO_CODE))
    return held.groupBy("code").agg(F.count("*").alias("candidates"), F.min("id").alias("new_ID"))


def find_repairs(rows: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """The rows with a column ``repairs``: for each reference a struct of reference, broken, old_ID, code, candidates and new_ID.

    A reference is broken if its key is null or no parent has it. Its candidates are the
    parents that have its code in any of their code columns; new_ID is set if there is exactly one.
    """
    keys = {r.parents: r.parents.select(r.parent_key) for r in references}
    out = flag_unmatched(rows, [(r.key, keys[r.parents], f"_unmatched_{i}") for i, r in enumerate(references)])
    structs = []
    for i, ref in enumerate(references):
        broken = F.col(ref.key).isNull() | F.col(f"_unmatched_{i}")
        known = _by_code(ref).select(F.col("code").alias(f"_code_{i}"), F.struct("candidates", "new_ID").alias(f"_found_{i}"))
        # Only broken references look for a code, so a code in wide use gathers no rows.
        wanted = F.when(broken, F.col(ref.code))
        out = out.join(known, wanted == F.col(f"_code_{i}"), "left")
        n = F.coalesce(F.col(f"_found_{i}.candidates"), F.lit(0))
        structs.append(F.struct(
            F.lit(ref.name).alias("reference"), broken.alias("broken"), F.col(ref.key).alias("old_ID"), F.col(ref.code).alias("code"),
            n.alias("candidates"), F.when(n == 1, F.col(f"_found_{i}.new_ID")).alias("new_ID")))
    return out.select(*rows.columns, F.array(*structs).alias("repairs"))


def broken_references(found: DataFrame, row_key: str) -> DataFrame:
    """One row per broken reference, repairable or not."""
    return found.select(row_key, F.explode(F.filter("repairs", lambda r: r["broken"])).alias("r")).select(
        row_key, "r.reference", "r.old_ID", "r.code", "r.candidates", "r.new_ID")


def repaired(found: DataFrame, references: Sequence[Reference]) -> DataFrame:
    """All rows, with the keys that could be told from their codes in place."""
    new = {r.key: F.coalesce(F.col("repairs")[i]["new_ID"], F.col(r.key)) for i, r in enumerate(references)}
    return found.withColumns(new).drop("repairs")
