"""Global ranking without funnelling every row through one task.

A window with no partition moves all rows into a single partition. For tables
that grow with the data, ``global_positions`` instead counts rows per group
(a small table: one row per group), turns the counts into offsets, and numbers
rows within each group in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def global_positions(df: DataFrame, group_col: str, group_order: Column,
                     within_order: list[Column], out: str = "position",
                     total: str | None = None) -> DataFrame:
    """Add a 1-based position over the whole table.

    Rows are ordered by ``group_order`` (an ordering of ``group_col``) and then
    by ``within_order`` inside each group. ``group_col`` must have a bounded
    number of values with bounded rows each (a trading date, a listed
    security): the per-group numbering then stays parallel and the table of
    group offsets, one row per group, is small enough to broadcast.
    With ``total``, the table's row count is added as that column.
    """
    counts = df.groupBy(group_col).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        group_col, "_n",
        (F.sum("_n").over(Window.orderBy(group_order)
                          .rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"))
    offsets = offsets.select(group_col, F.coalesce("_offset", F.lit(0)).alias("_offset"),
                             *([F.sum("_n").over(Window.partitionBy()).alias(total)] if total else []))
    numbered = df.withColumn(
        "_rn", F.row_number().over(Window.partitionBy(group_col).orderBy(*within_order)))
    return (numbered.join(F.broadcast(offsets), group_col)
            .withColumn(out, (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .drop("_offset", "_rn"))
