"""Refresh plans: bar and feature tables updated from newly arrived downloads.

``state`` is the folder that holds the saved tables from one run to the next:
``downloads/`` laid out by arrival day, ``bars/`` and ``features/``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import bars as bar_ops
from tidemark.operators import indicators as ind
from tidemark.operators import levels
from tidemark.operators import refresh
from tidemark.plans.common import load, write_and_read
from tidemark.schemas import BAR_COLUMNS
from tidemark.session import new_output_dir
from tidemark.sources import landing


def land_downloads(spark: SparkSession, tables: str, state: str) -> None:
    """Add the downloads in ``tables`` to those laid out by arrival day."""
    landing.land(load(spark, tables, "bar_downloads"), load(spark, tables, "download_arrivals"), f"{state}/downloads")


def _start(spark: SparkSession, tables: str, since: str, state: str) -> None:
    """Build the bar table as it was before ``since``, unless there is one."""
    if refresh.is_started(spark, f"{state}/bars"):
        return
    land_downloads(spark, tables, state)
    earlier = landing.arrived(spark, f"{state}/downloads", since, before=True)
    refresh.start_table(spark, f"{state}/bars", bar_ops.merge_first_seen(load(spark, tables, "stored_bars"), earlier))


def _merge(spark: SparkSession, since: str, state: str) -> DataFrame:
    batch = landing.arrived(spark, f"{state}/downloads", since)
    return refresh.merge_downloads(spark, f"{state}/bars", f"since {since}", batch)


def price_refresh_increment_job(spark: SparkSession, tables: str, since: str = "2026-07-01",
                                state: str | None = None) -> DataFrame:
    """Merge the downloads that arrived at ``since`` (UTC) or later into the
    saved bar table and return the bars that this adds or alters.

    Only the folders of the new arrival days are read, and only the securities
    that they touch are written. Without a saved table in ``state``, one is built
    first from the earlier downloads. For the next run, hand new downloads to
    ``land_downloads`` and give a later ``since``. A run that was stopped is
    simply started again; one that ended returns the same changes again.
    """
    state = state or new_output_dir(spark, "refresh")
    _start(spark, tables, since, state)
    return (_merge(spark, since, state).where(F.col("change").isNotNull())
            .select("code", "date", "change", *BAR_COLUMNS[2:]))


def feature_refresh_increment_job(spark: SparkSession, tables: str, since: str = "2026-07-01",
                                  state: str | None = None) -> DataFrame:
    """Bring the saved bar and feature tables up to date with the downloads that
    arrived at ``since`` (UTC) or later, and return the feature rows that were
    computed anew. Runs as ``price_refresh_increment_job`` does."""
    state = state or new_output_dir(spark, "refresh")
    _start(spark, tables, since, state)
    # Started before the merge, so the saved features always match the saved bars.
    if not refresh.is_started(spark, f"{state}/features"):
        refresh.start_table(spark, f"{state}/features", ind.feature_table(refresh.bar_table(spark, f"{state}/bars")))
    entered = _merge(spark, since, state)
    changes = refresh.refresh_features(spark, f"{state}/features", f"since {since}",
                                       refresh.bar_table(spark, f"{state}/bars"), entered)
    return changes.select("code", "date", "change", *ind.FEATURE_TABLE_COLUMNS[2:])


def levelled_bars(spark: SparkSession, tables: str) -> DataFrame:
    """First-seen bars with prices on their security's newest level (not written)."""
    stored, downloads = load(spark, tables, "stored_bars"), load(spark, tables, "bar_downloads")
    # With fewer than the session's own number, Spark would shuffle again before each join.
    partitions = levels.partitions_for(downloads.count(), least=int(spark.conf.get("spark.sql.shuffle.partitions")))
    closes = write_and_read(spark, levels.source_closes(stored, downloads, partitions), "source_closes")
    return levels.level_prices(bar_ops.merge_first_seen(stored, downloads), levels.source_levels(closes, partitions))


def price_level_job(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Bring each security's bars to one price level, so that dividends and
    splits between downloads leave no jump, and write them by code."""
    return write_and_read(spark, levelled_bars(spark, tables), "levelled_bars", out, partition_by=["code"])
