"""Shared plumbing for the plans: reading inputs and writing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_output_dir, prepare
from tidemark.sources.tables import read_table


def load(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """Read an input table from the folder ``tables``."""
    prepare(spark)
    return read_table(spark, tables, name)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Overwrite a Parquet table at ``path``.

    Spark's commit protocol makes the new files visible only when every task
    has finished, so a job stopped mid-write leaves the previous table (or
    nothing) and a rerun simply writes it again. The whole table is replaced,
    partitions that got no new rows included.
    """
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read(spark: SparkSession, df: DataFrame, name: str, out: str | None = None,
                   partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` to ``out`` (a fresh folder below the checkpoint root when
    omitted) and return the written table, which also cuts the lineage."""
    path = out or new_output_dir(spark, name)
    write_table(df, path, partition_by)
    # Read back with the written schema: partition values (codes) must stay
    # text with their leading zeros rather than be inferred as numbers.
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
