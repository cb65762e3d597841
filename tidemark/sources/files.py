"""File sources and sinks around the Parquet tables.

- Per-security CSV histories (one ``<code>.csv`` per security, the code taken
  from the file name) read as one directory scan.
- A universe saved as CSV, read with text codes and normalized.
- Result tables read with their declared schema, or empty when not written yet.
- CSV exports with a header, and per-security CSV folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.codes import normalize_code
from tidemark.functions.dates import iso_date

PRICE_FIELDS = ["open", "high", "low", "close"]


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def read_per_security_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Bars from a folder of ``<code>.csv`` files (plain comma-separated, no
    quoted fields), one row per file read whole.

    Spark's CSV reader binds columns by position and takes one header for
    all files, so files with other column orders would silently swap close
    and volume. Each file is therefore split by its own header line and
    columns are bound by name (case-insensitive). A file is one security's
    history, so a task holds at most one history at a time. Rows whose date
    is not a real YYYY-MM-DD date drop; values that do not parse become
    null. Columns: code, date, open, high, low, close, volume.
    """
    raw = (spark.read.option("pathGlobFilter", "*.csv").text(folder, wholetext=True)
           .select(F.regexp_replace(F.col("_metadata.file_name"), r"\.csv$", "").alias("file"),
                   F.split(F.regexp_replace("value", "\r", ""), "\n").alias("lines")))
    header = F.transform(F.split(F.element_at("lines", 1), ","),
                         lambda h: F.lower(F.regexp_replace(h, r"(?U)^[\s\ufeff]+|\s+$", "")))
    rows = raw.select("file", header.alias("header"),
                      F.explode(F.slice("lines", 2, F.greatest(F.size("lines") - 1, F.lit(1))))
                      .alias("line"))
    rows = rows.where(F.length("line") > 0).withColumn("fields", F.split("line", ","))

    def field(name):
        idx = F.array_position("header", F.lit(name)).cast("int")
        return F.when(idx > 0, F.trim(F.try_element_at("fields", idx)))

    lacking = (F.array_position("header", F.lit("date")) * F.array_position("header", F.lit("close"))
               * F.array_position("header", F.lit("volume"))) == 0
    # The check sits inside the date, which every row's filter reads, so
    # neither column pruning nor filter push-down can skip it.
    guard = F.when(lacking, F.raise_error(F.concat(
        F.lit("price file lacks date, close or volume: "), F.col("file"))))
    out = rows.select(
        normalize_code(F.col("file")).alias("code"),
        F.coalesce(guard.cast("date"), iso_date(F.substring(field("date"), 1, 10))).alias("date"),
        *[field(p).try_cast("double").alias(p) for p in PRICE_FIELDS],
        field("volume").try_cast("double").try_cast("bigint").alias("volume"))
    return out.where(F.col("date").isNotNull())


UNIVERSE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("name", T.StringType()),
    T.StructField("market", T.StringType()), T.StructField("industry", T.StringType()),
    T.StructField("ticker", T.StringType()), T.StructField("ordinal", T.LongType()),
])


BAR_TABLE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("date", T.DateType()),
    *[T.StructField(p, T.DoubleType()) for p in PRICE_FIELDS], T.StructField("volume", T.LongType()),
    T.StructField("source", T.StringType()), T.StructField("fetched_at", T.TimestampType()),
    T.StructField("run_id", T.LongType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("prediction_date", T.DateType()), T.StructField("target_date", T.DateType()),
    T.StructField("symbol", T.StringType()), T.StructField("today_close", T.DoubleType()),
    T.StructField("predicted_close", T.DoubleType()), T.StructField("predicted_return", T.DoubleType()),
    T.StructField("predicted_direction", T.StringType()),
])

EVALUATION_SCHEMA = T.StructType([
    T.StructField("prediction_date", T.DateType()), T.StructField("target_date", T.DateType()),
    T.StructField("actual_date", T.DateType()), T.StructField("symbol", T.StringType()),
    T.StructField("today_close", T.DoubleType()), T.StructField("predicted_close", T.DoubleType()),
    T.StructField("actual_close", T.DoubleType()), T.StructField("predicted_direction", T.StringType()),
    T.StructField("actual_direction", T.StringType()), T.StructField("direction_correct", T.IntegerType()),
    T.StructField("abs_error", T.DoubleType()), T.StructField("pct_error", T.DoubleType()),
])


def read_universe_csv(spark: SparkSession, path: str) -> DataFrame:
    """A universe saved as CSV (UTF-8, byte-order mark allowed): codes stay
    text, a trailing '.0' left by spreadsheet tools is removed."""
    raw = spark.read.option("header", "true").option("encoding", "UTF-8").csv(path)
    renamed = raw.toDF(*[c.lstrip("﻿").strip().lower() for c in raw.columns])
    out = renamed.withColumn("code", normalize_code(F.col("code")))
    if "ordinal" in out.columns:
        out = out.withColumn("ordinal", F.expr("try_cast(ordinal as bigint)"))
    return out


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A written result table, or an empty one with ``schema`` when the path
    does not exist yet."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def export_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV export with a header row."""
    df.write.mode("overwrite").option("header", "true").csv(path)


def write_per_security_csv(df: DataFrame, path: str) -> None:
    """One folder of CSV rows per security, dates as YYYY-MM-DD."""
    out = df.withColumn("date", F.date_format("date", "yyyy-MM-dd"))
    out.write.mode("overwrite").partitionBy("code").option("header", "true").csv(path)
