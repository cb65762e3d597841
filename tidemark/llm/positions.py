"""Running totals over whole tables without one task seeing every row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Enough that a bucket of tens of billions of rows still sorts in one task,
# few enough that the table of bucket totals stays small.
BUCKETS = 4096


def add_start(df: DataFrame, ids: list[str], size: Column, out: str,
              group: list[str] | None = None) -> DataFrame:
    """Add ``out``: the sum of ``size`` over the rows that come before a row.

    Rows come in order of a hash bucket of ``ids`` and of ``ids`` within it, so
    the order depends on the rows alone, not on files or partitions. ``ids``
    should tell rows apart; fully equal rows follow each other in any order.
    With ``group``, sums start anew in each group. Each bucket is summed in a
    task of its own and shifted by the totals of the buckets before it: at most
    4,096 totals per group.
    """
    group = group or []
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*ids), F.lit(BUCKETS)).cast("int"))
    before = (Window.partitionBy(*group, "_bucket").orderBy(*ids)
              .rowsBetween(Window.unboundedPreceding, -1))
    sums = bucketed.withColumn("_size", size.cast("bigint")).withColumn(
        "_inner", F.coalesce(F.sum("_size").over(before), F.lit(0)))
    earlier = (Window.partitionBy(*group).orderBy("_bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (bucketed.groupBy(*group, "_bucket").agg(F.sum(size.cast("bigint")).alias("_total"))
               .select(*[F.col(c).alias(f"_of_{c}") for c in group], F.col("_bucket").alias("_of"),
                       F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_offset")))
    same = F.col("_bucket") == F.col("_of")
    for c in group:
        same = same & F.col(c).eqNullSafe(F.col(f"_of_{c}"))
    offsets = offsets if group else F.broadcast(offsets)
    return (sums.join(offsets, same, "left")
            .withColumn(out, F.col("_inner") + F.col("_offset"))
            .drop("_bucket", "_size", "_inner", "_of", "_offset", *[f"_of_{c}" for c in group]))
