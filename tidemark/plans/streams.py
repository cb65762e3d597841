"""Streaming plans: run a stream over the tables and return its table.

Each plan starts its stream with an available-now trigger (process what is
there, then stop), waits for it, and returns the resulting table. Progress
and state live in checkpoints below ``root`` (by default a fresh folder
below the session's checkpoint root); calling again with the same ``root``
resumes from the checkpoint instead of starting over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.plans.market import universe
from tidemark.session import new_output_dir, prepare
from tidemark.streaming import forecast_evaluation, forecast_history, price_refresh, watchlist


def _root(spark, name, root):
    prepare(spark)
    return root or new_output_dir(spark, name)


def price_refresh_stream(spark: SparkSession, tables: str, root: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge download batches read as a stream into the bar table."""
    root = _root(spark, "bars_stream", root)
    q = price_refresh.start(spark, tables, f"{root}/table", f"{root}/checkpoint",
                            max_files_per_trigger)
    q.awaitTermination()
    return price_refresh.bar_table(spark, f"{root}/table")


def forecast_history_stream(spark: SparkSession, tables: str, root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintain the forecast history from the forecast log read as a stream."""
    root = _root(spark, "history_stream", root)
    q = forecast_history.start(spark, tables, f"{root}/table", f"{root}/checkpoint",
                               max_files_per_trigger)
    q.awaitTermination()
    return forecast_history.history_table(spark, tables, f"{root}/table")


def watchlist_state_stream(spark: SparkSession, tables: str, root: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep every session's watchlist current from pin events read as a stream."""
    root = _root(spark, "watchlist_stream", root)
    q = watchlist.start(spark, tables, universe(spark, tables), f"{root}/table",
                        f"{root}/checkpoint", max_files_per_trigger)
    q.awaitTermination()
    return watchlist.watchlists(spark, f"{root}/table")


def forecast_evaluation_stream(spark: SparkSession, tables: str, root: str | None = None,
                               max_files_per_trigger: int | None = None,
                               keep_days: int = forecast_evaluation.KEEP_DAYS) -> DataFrame:
    """Reconcile forecasts as bars and forecasts arrive as streams."""
    root = _root(spark, "evaluation_stream", root)
    q = forecast_evaluation.start(spark, tables, f"{root}/table", f"{root}/checkpoint", max_files_per_trigger,
                                  keep_days=keep_days)
    q.awaitTermination()
    return forecast_evaluation.evaluation_table(spark, f"{root}/table")
