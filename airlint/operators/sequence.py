"""Positions of rows in a sorted order, within groups or over a whole table.

``row_number()`` over a window puts a whole group, or a whole table, in one task.
Here rows are range-partitioned on (group, order) so a group of any size spreads
over many partitions. Each partition is sorted, and ``monotonically_increasing_id``
then numbers its rows in that order. A small table of (partition, group) blocks
gives each block the number of rows of its group in earlier partitions, and a
row's position is that offset plus its place in the block. The order columns must
be unique within a group, so that every recomputation gives the same positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from airlint.session import new_run_dir


def number_rows(
    df: DataFrame,
    order: Sequence[str],
    groups: Sequence[str] = (),
    position: str = "position",
    group_size: str | None = None,
    start: Column | int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` = ``start`` + 1-based place of each row within its group.

    Groups compare nulls as equal. ``group_size`` optionally adds the group's row
    count. ``start`` may be a column, such as a scalar subquery.
    """
    groups, order = list(groups), list(order)
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*groups, *order]
    # The partition and row tags are materialized once: the block table and the rows
    # must see the same range bounds, and a range partitioner draws its bounds from a
    # sample that differs between two evaluations of the same plan. Columnar files take a
    # fraction of the space of a checkpoint.
    path = new_run_dir(spark, "numbered-rows")
    (
        df.repartitionByRange(parts, *[F.asc_nulls_first(k) for k in keys])
        .sortWithinPartitions(*[F.asc_nulls_first(k) for k in keys])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    tagged = spark.read.parquet(path)
    blocks = tagged.groupBy("_part", *groups).agg(
        F.count(F.lit(1)).alias("_block_rows"), F.min("_row").alias("_block_first")
    )
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    cols = {"_before": F.coalesce(F.sum("_block_rows").over(earlier), F.lit(0))}
    if group_size:
        cols[group_size] = F.sum("_block_rows").over(Window.partitionBy(*groups)).cast("bigint")
    blocks = blocks.withColumns(cols).drop("_block_rows")
    cond = tagged["_part"] == blocks["_part"]
    for g in groups:
        cond = cond & tagged[g].eqNullSafe(blocks[g])
    joined = tagged.join(blocks, cond, "inner").drop(blocks["_part"])
    for g in groups:
        joined = joined.drop(blocks[g])
    start_col = start if isinstance(start, Column) else F.lit(start)
    place = F.col("_before") + (F.col("_row") - F.col("_block_first")) + 1
    return joined.withColumn(position, (start_col + place).cast("bigint")).drop(
        "_part", "_row", "_before", "_block_first"
    )
