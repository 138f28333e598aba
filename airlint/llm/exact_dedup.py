"""Documents with equal texts, found by a 128-bit hash and confirmed byte by byte."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airlint.llm.text import lower_ascii


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Texts are equal if they agree after A-Z are lower-cased; null counts as empty.
    ``keep`` names the document that stays of each group: the one with the "smallest" or
    the "largest" id. Rows that repeat an id are separate members of their group. A null
    id stays only where its group has no other. Other columns are ignored.

    Groups are formed by hash and text together, so texts that merely share a hash are
    told apart. A copied text is reduced to one row per task before it is shuffled, and
    rows then find their group by digests, in a join that can be split at hot keys.
    """
    def digests(text: Column) -> dict[str, Column]:
        return {"_hash": F.md5(text), "text_sha256": F.sha2(text, 256)}

    texts = docs.select(F.col(id_column).alias("doc_id"), lower_ascii(F.coalesce(text_column, F.lit(""))).alias("_text"))
    pick = {"smallest": F.min, "largest": F.max}[keep]
    groups = texts.withColumn("_hash", F.md5("_text")).groupBy("_hash", "_text").agg(
        pick("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    ).select("keep_id", "group_size", *[c.alias(k) for k, c in digests(F.col("_text")).items()])
    rows = texts.select("doc_id", *[c.alias(k) for k, c in digests(F.col("_text")).items()])
    return rows.join(groups, ["_hash", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
