"""Idempotent micro-batch output for ``foreachBatch`` sinks.

Structured Streaming may replay a micro-batch after a failure, with the same
batch id and the same input. Each batch here writes its already reduced rows
to its own folder named by the batch id, overwriting whatever a failed
attempt left, so a replay can never apply a batch twice. Readers combine the
batch folders with an order-insensitive reduction (a min or max over a
struct), which is what makes arrival order irrelevant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id):012d}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder (replays overwrite)."""
    df.write.mode("overwrite").parquet(batch_path(root, batch_id))


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch rows written so far (empty, with ``schema``, before any)."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(root)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return spark.createDataFrame([], schema)
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    return spark.read.schema(full).parquet(root)
