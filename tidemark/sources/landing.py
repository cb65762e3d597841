"""Vendor downloads laid out by the day they arrived.

A refresh that asks for recent arrivals then opens only the folders of those
days, however many downloads lie before them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.dates import utc_day
from tidemark.sources.tables import SCHEMAS

LANDED_SCHEMA = T.StructType([*SCHEMAS["bar_downloads"].fields, T.StructField("arrived_at", T.TimestampType()),
                              T.StructField("arrival_day", T.DateType())])


def land(downloads: DataFrame, arrivals: DataFrame, path: str) -> None:
    """Write downloads below ``path``, one folder for each UTC day of arrival.

    ``arrivals`` has one row per run_id; downloads without one go to a folder of
    their own. Days that the downloads do not touch stay as they are; those they
    do are replaced, so hand over whole days. Running it again changes nothing.
    """
    days = downloads.join(arrivals.select("run_id", "arrived_at"), "run_id", "left").withColumn(
        "arrival_day", utc_day(F.col("arrived_at")))
    # By range: a busy day is spread over tasks, and a day still has few files.
    (days.select(*LANDED_SCHEMA.fieldNames()).repartitionByRange("arrival_day", "arrived_at", "run_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("arrival_day").parquet(path))


def arrived(spark: SparkSession, path: str, since: str, before: bool = False) -> DataFrame:
    """Landed downloads that arrived at ``since`` (UTC) or later, or with
    ``before`` the others, those without an arrival included."""
    moment = F.lit(since).cast("timestamp")
    rows = spark.read.schema(LANDED_SCHEMA).parquet(path)
    if before:
        rows = rows.where(F.col("arrival_day").isNull() | (F.col("arrival_day") <= utc_day(moment))
                          & (F.col("arrived_at") < moment))
    else:
        rows = rows.where((F.col("arrival_day") >= utc_day(moment)) & (F.col("arrived_at") >= moment))
    return rows.select(*SCHEMAS["bar_downloads"].fieldNames())
