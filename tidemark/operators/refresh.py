"""Bar and feature tables kept up to date from new downloads alone.

Both tables are saved per security (see ``sources/versions.py``). A batch of
downloads rewrites only the securities it adds to or restates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.operators import bars as bar_ops
from tidemark.operators import indicators as ind
from tidemark.sources import versions
from tidemark.sources.files import BAR_TABLE_SCHEMA

FIRST_STEP = "start"
FEATURE_SCHEMA = T.StructType([
    T.StructField("code", T.StringType()), T.StructField("date", T.DateType()), T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()), *[T.StructField(c, T.DoubleType()) for c in ind.FEATURE_TABLE_COLUMNS[4:]]])


def bar_table(spark: SparkSession, root: str) -> DataFrame:
    """The saved bar table, with the source of each bar."""
    return versions.current(spark, root, BAR_TABLE_SCHEMA)


def feature_table(spark: SparkSession, root: str) -> DataFrame:
    return versions.current(spark, root, FEATURE_SCHEMA)


def is_started(spark: SparkSession, root: str) -> bool:
    return versions.part_of(spark, root, FIRST_STEP) is not None


def start_table(spark: SparkSession, root: str, rows: DataFrame) -> None:
    """Save a table's first rows."""
    versions.replace(root, FIRST_STEP, versions.new_part(spark, root), rows)


def merge_downloads(spark: SparkSession, root: str, step: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of downloads into the bar table where the first-seen bar wins.

    Returns the bars that enter it (see ``bars.increment``). ``step`` names the
    batch: one that was merged before is not merged again.
    """
    return versions.update(spark, root, step, BAR_TABLE_SCHEMA,
                           lambda saved: bar_ops.increment(saved, batch), bar_ops.apply_increment)


def refresh_features(spark: SparkSession, root: str, step: str, bars: DataFrame, entered: DataFrame) -> DataFrame:
    """Bring the feature table up to date with bars that entered the bar table.

    ``bars`` is the bar table after, and ``entered`` what ``merge_downloads``
    returned. Returns the rows that are new, gone or computed anew (see
    ``indicators.changed_features``); all others stay as saved.
    """
    moved = entered.where("moved").select("code", "date")

    def enter(touched: DataFrame, changes: DataFrame) -> DataFrame:
        kept = touched.join(changes.select("code", "date"), ["code", "date"], "left_anti")
        return kept.select(*touched.columns).unionByName(
            changes.where(F.col("change") != "delete").select(*touched.columns))

    return versions.update(spark, root, step, FEATURE_SCHEMA,
                           lambda saved: ind.changed_features(saved, bars, moved), enter)
