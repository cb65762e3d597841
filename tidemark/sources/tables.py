"""Typed readers for the screen's input tables.

Each table lives in a folder as ``<name>.parquet`` (a file or a folder of part
files). Schemas are declared, never inferred, so codes stay text and a scan
only reads the columns a plan uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

SCHEMAS: dict[str, T.StructType] = {
    "listing_pages": T.StructType([
        T.StructField("page_id", T.LongType()),
        T.StructField("market", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("content", T.BinaryType()),
    ]),
    "stored_bars": T.StructType([
        T.StructField("code", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]),
    "bar_downloads": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("fetched_at", T.TimestampType()),
        T.StructField("ticker", T.StringType()),
        T.StructField("date", T.DateType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
    ]),
    "forecast_log": T.StructType([
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("today_close", T.DoubleType()),
        T.StructField("predicted_close", T.DoubleType()),
    ]),
    "pin_events": T.StructType([
        T.StructField("event_id", T.LongType()),
        T.StructField("session_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("action", T.StringType()),
        T.StructField("code", T.StringType()),
    ]),
    "industry_weights": T.StructType([
        T.StructField("industry", T.StringType()),
        T.StructField("weight", T.DoubleType()),
    ]),
    "download_arrivals": T.StructType([
        T.StructField("run_id", T.LongType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]),
    "exchange_holidays": T.StructType([
        T.StructField("date", T.DateType()),
        T.StructField("market", T.StringType()),
    ]),
}


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(table_dir, name))


def read_stream(spark: SparkSession, table_dir: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one input table as a file stream.

    ``table_dir`` may hold the table as one file (picked by name) or as a
    folder of part files that keeps growing.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    path = table_path(table_dir, name)
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(table_dir)
