"""Reading input tables and keeping intermediate ones in shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.session import new_output_dir


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then read stored rows, so neither a lost executor nor a second
    use of the table repeats the work before it.
    """
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def keep_by(df: DataFrame, column: str, name: str) -> DataFrame:
    """Like ``keep``, in buckets of ``column``: joins on it leave the table in place."""
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    table = path.rsplit("/", 1)[1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, column).option("path", path).saveAsTable(table)
    return spark.table(table)
