"""How late vendor downloads arrive, and what that does to the bar table.

A download is identified by (run_id, fetched_at, code). Bars are reduced per
(code, date) and runs are ordered within single fetch days, so the many
downloads of a heavily watched security never meet in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.codes import code_of_ticker
from tidemark.functions.dates import utc_day
from tidemark.operators.bars import stored_candidates

RUN = ["run_id", "fetched_at", "code"]


def _overtaken(runs: DataFrame) -> DataFrame:
    """``runs`` plus late: whether a run of the same code was fetched later
    but arrived earlier. The earliest arrival among later fetches is found
    within the fetch day, then over the days after it."""
    by_day = runs.withColumn("_day", utc_day(F.col("fetched_at")))
    same_day = (Window.partitionBy("code", "_day").orderBy(F.unix_micros("fetched_at").desc())
                .rangeBetween(Window.unboundedPreceding, -1))
    later_days = (Window.partitionBy("code").orderBy(F.col("_day").desc())
                  .rowsBetween(Window.unboundedPreceding, -1))
    days = (by_day.groupBy("code", "_day").agg(F.min("arrived_at").alias("_a"))
            .select("code", "_day", F.min("_a").over(later_days).alias("_later_day")))
    first = F.least(F.min("arrived_at").over(same_day), F.col("_later_day"))
    return (by_day.join(days, ["code", "_day"]).withColumn("_first", first)
            .withColumn("late", F.when(F.col("arrived_at").isNotNull(),
                                       F.coalesce(F.col("_first") < F.col("arrived_at"), F.lit(False))))
            .select(*runs.columns, "late"))


def arrival_lag(stored: DataFrame, downloads: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per download with a dated bar: its delay, whether a later fetch
    overtook it, the dates it carries, those it supplies to the first-seen bar
    table, and how many of these an earlier arrival had supplied before."""
    rows = (downloads.where(F.col("date").isNotNull())
            .select("run_id", "fetched_at", code_of_ticker(F.col("ticker")).alias("code"), "date"))
    runs = (rows.groupBy(*RUN).agg(F.count_distinct("date").alias("bars"))
            .join(arrivals, "run_id", "left"))
    winner = F.min(F.struct("fetched_at", "run_id", "arrived_at"))
    won = (rows.join(arrivals, "run_id", "left").groupBy("code", "date")
           .agg(winner.alias("w"), F.min("arrived_at").alias("first_arrival"))
           .join(stored_candidates(stored).select("code", "date"), ["code", "date"], "left_anti")
           .groupBy(F.col("w.run_id").alias("run_id"), F.col("w.fetched_at").alias("fetched_at"), "code")
           .agg(F.count(F.lit(1)).alias("bars_won"),
                F.count_if(F.col("first_arrival") < F.col("w.arrived_at")).alias("bars_taken_over")))
    lag = (F.unix_micros("arrived_at") - F.unix_micros("fetched_at")) / F.lit(1e6)
    return (_overtaken(runs).join(won, RUN, "left")
            .select(*RUN, "arrived_at", lag.alias("lag_seconds"), "late", "bars",
                    F.coalesce("bars_won", F.lit(0)).cast("bigint").alias("bars_won"),
                    F.coalesce("bars_taken_over", F.lit(0)).cast("bigint").alias("bars_taken_over")))
