"""Daily top-n backtest over scored rows with forward returns.

Each date keeps its n highest-probability rows (a per-date group limit), the
day's equal-weight return is their mean forward return, and the cumulative
return compounds day by day. The daily table has one row per trading date,
so the compounding window is bounded by the calendar, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.schemas import COST_PER_TRADE


def daily_top_n(rows: DataFrame, n: int = 3) -> DataFrame:
    """Per date, the n rows with the highest prob_up (code breaks ties),
    among rows with a forward return."""
    w = Window.partitionBy("date").orderBy(F.col("prob_up").desc(), F.col("code").asc())
    return (rows.where(F.col("fwd_return").isNotNull())
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("date", "rank", "code", "prob_up", "fwd_return"))


def backtest_daily(top: DataFrame) -> DataFrame:
    """Per date: picks, mean forward return, win rate, compounded return."""
    daily = top.groupBy("date").agg(
        F.count(F.lit(1)).alias("selected_count"),
        F.avg("fwd_return").alias("average_return"),
        F.avg(F.when(F.col("fwd_return") > 0, 1.0).otherwise(0.0)).alias("win_rate"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn(
        "cumulative_return", F.product(F.lit(1.0) + F.col("average_return")).over(running) - 1)


def picked_codes(top: DataFrame) -> DataFrame:
    """Per date, the picked codes, best first (at most n of them)."""
    return (top.groupBy("date").agg(F.sort_array(F.collect_list(F.struct("rank", "code"))).alias("_p"))
            .select("date", F.col("_p.code").alias("codes")))


def backtest_summary(daily: DataFrame) -> DataFrame:
    """Days, final cumulative return, mean daily return and win rate."""
    return daily.agg(
        F.count(F.lit(1)).alias("days"),
        F.max_by("cumulative_return", "date").alias("total_return"),
        F.avg("average_return").alias("avg_daily_return"),
        F.avg("win_rate").alias("avg_win_rate"))


def backtest_tail(daily: DataFrame, n: int = 10) -> DataFrame:
    """The n latest days, position 1 for the oldest of them."""
    newest = Window.orderBy(F.col("date").desc())
    last = daily.withColumn("_k", F.row_number().over(newest)).where(F.col("_k") <= n)
    return (last.withColumn("position", F.row_number().over(Window.orderBy("date")).cast("int"))
            .select("position", "date", "selected_count", "average_return", "win_rate",
                    "cumulative_return"))


def mark_picks(forward: DataFrame, top: DataFrame) -> DataFrame:
    """``forward`` (see ``dataset.forward_returns``) plus picked and bought.

    A pick is bought unless the security's previous row was a pick too, and so
    still held. ``top`` has a few rows per trading day and is broadcast.
    """
    picks = F.broadcast(top.select("code", "date", F.lit(True).alias("_pick")))
    before = F.lag("picked", 1, False).over(Window.partitionBy("code").orderBy("date"))
    return (forward.join(picks, ["code", "date"], "left")
            .withColumn("picked", F.col("_pick").isNotNull()).drop("_pick")
            .withColumn("bought", F.col("picked") & ~before))


def turnover_backtest(marked: DataFrame, cost: float = COST_PER_TRADE) -> DataFrame:
    """Per date: picks, those newly bought, and the mean return before and after
    their cost. One cost covers buying and selling."""
    daily = marked.where("picked").groupBy("date").agg(
        F.count(F.lit(1)).alias("selected_count"), F.count_if("bought").alias("bought"),
        F.avg("fwd_return").alias("gross_return"))
    net = F.col("gross_return") - F.lit(cost) * F.col("bought") / F.col("selected_count")
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("net_return", net).withColumn(
        "net_cumulative_return", F.product(1 + F.col("net_return")).over(running) - 1)


def turnover_summary(daily: DataFrame) -> DataFrame:
    return daily.agg(F.count(F.lit(1)).alias("days"),
                     F.max_by("net_cumulative_return", "date").alias("net_total_return"),
                     F.avg("net_return").alias("avg_net_return"))


def positions(marked: DataFrame, cost: float = COST_PER_TRADE) -> DataFrame:
    """Unbroken runs of picks of one security, from entry to exit.

    Dates without a row of the security don't end a run. A position is entered at
    its first pick's close and left at the close after its last.
    """
    number = F.count_if("bought").over(Window.partitionBy("code").orderBy("date"))
    runs = marked.withColumn("_run", number).where("picked").groupBy("code", "_run").agg(
        F.min("date").alias("entry_date"), F.max("next_date").alias("exit_date"), F.count(F.lit(1)).alias("picks"),
        F.min_by("close", "date").alias("entry_close"), F.max_by("next_close", "date").alias("exit_close"))
    return (runs.withColumn("gross_return", F.col("exit_close") / F.col("entry_close") - 1)
            .withColumn("net_return", F.col("gross_return") - cost).drop("_run"))


def signal_outcomes(signals: DataFrame, forward: DataFrame) -> DataFrame:
    """Next-day results per trading signal, also against the same day's mean.

    ``signals`` and ``forward`` have one row per (code, date); rows without a
    forward return do not count.
    """
    returns = forward.where(F.col("fwd_return").isNotNull()).select("code", "date", "fwd_return")
    rows = signals.select("code", "date", "signal", "pred_return").join(returns, ["code", "date"])
    market = F.avg("fwd_return").over(Window.partitionBy("date"))
    return (rows.withColumn("excess", F.col("fwd_return") - market).groupBy("signal")
            .agg(F.count(F.lit(1)).alias("observations"), F.count_distinct("code").alias("securities"),
                 F.avg("pred_return").alias("mean_pred_return"), F.avg("fwd_return").alias("mean_return"),
                 F.avg("excess").alias("mean_excess"),
                 F.avg((F.col("fwd_return") > 0).cast("double")).alias("win_rate")))
