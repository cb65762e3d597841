"""Holdout reports: error metrics, trading rules and a threshold sweep.

Holdout rows carry ``p`` (the raw predicted return, not bounded), ``r``
(target_return), ``target``, close, ma20 and ma60, and for the classifier
``prob_up``. Every report is a single aggregation pass: each rule or sweep
cell is a set of conditional aggregates over the same scan, then unpivoted,
so the 14-cell sweep reads the holdout once and never joins it to the grid.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.signals import uptrend
from tidemark.schemas import COST_PER_TRADE, STRATEGY_COLUMNS, SWEEP_THRESHOLDS

# The three named trading rules: (name, threshold, uses trend filter).
STRATEGIES = [
    ("return_gt_0", 0.0, False),
    ("return_gt_2pct", 0.02, False),
    ("return_gt_2pct_trend", 0.02, True),
]


def _passes(threshold: float, trend: bool) -> Column:
    cond = F.col("p") > F.lit(threshold)
    if trend:
        cond = cond & uptrend(F.col("close"), F.col("ma20"), F.col("ma60"))
    return F.coalesce(cond, F.lit(False))


def _rule_metrics(cells: list[tuple[str, float, bool]], cost: float) -> list[Column]:
    """Conditional aggregates for each cell, packed as one struct per cell."""
    out = []
    r = F.col("r")
    for i, (name, threshold, trend) in enumerate(cells):
        ok = _passes(threshold, trend)
        rr = F.when(ok, r)
        out.append(F.struct(
            F.lit(name).alias("strategy"), F.lit(threshold).cast("double").alias("threshold"),
            F.lit(trend).alias("trend_filter"),
            F.count_if(ok).alias("trades"),
            F.avg(F.when(ok, F.when(r > 0, 1.0).otherwise(0.0))).alias("win_rate"),
            F.avg(rr).alias("avg_return"),
            F.sum(rr).alias("total_return"),
            F.avg(rr - cost).alias("net_avg_return"),
            F.sum(rr - cost).alias("net_total_return")).alias(f"c{i}"))
    return out


def _report(holdout: DataFrame, cells: list[tuple[str, float, bool]], cost: float) -> DataFrame:
    packed = holdout.agg(*_rule_metrics(cells, cost))
    rows = packed.select(F.explode(F.array(*[F.col(f"c{i}") for i in range(len(cells))])).alias("c"))
    return rows.select(*[F.col(f"c.{c}").alias(c) for c in STRATEGY_COLUMNS])


def strategy_summary(holdout: DataFrame, cost: float = COST_PER_TRADE) -> DataFrame:
    """The three named rules, always three rows."""
    return _report(holdout, STRATEGIES, cost)


def threshold_sweep(holdout: DataFrame, thresholds: list[float] = SWEEP_THRESHOLDS,
                    cost: float = COST_PER_TRADE) -> DataFrame:
    """Every threshold with and without the trend filter: always 2 x 7 rows.
    A prediction equal to a threshold is not a trade."""
    cells = [("sweep", t, trend) for trend in (False, True) for t in thresholds]
    return _report(holdout, cells, cost)


def strategy_confidence(holdout: DataFrame, draws: int = 2000, level: float = 0.95, seed: int = 42,
                        cost: float = COST_PER_TRADE) -> DataFrame:
    """How far each rule's mean net return may be luck: its interval when whole
    days are drawn anew.

    Each draw takes as many days as the holdout has, with replacement, by a hash
    of the draw's and the day's number, so reruns agree. A drawn day brings all
    its trades. Trades are summed per day first; after that, work depends on the
    number of days and draws alone. Draws without a trade don't count.
    """
    totals = []
    for i, (_, threshold, trend) in enumerate(STRATEGIES):
        traded = _passes(threshold, trend)
        totals += [F.count_if(traded).alias(f"n{i}"),
                   F.coalesce(F.sum(F.when(traded, F.col("r") - cost)), F.lit(0.0)).alias(f"s{i}")]
    every = Window.partitionBy()
    # One row per trading day, numbered from 0.
    days = (holdout.groupBy("date").agg(*totals)
            .select("*", (F.row_number().over(Window.orderBy("date")) - 1).alias("day"),
                    F.count(F.lit(1)).over(every).alias("days")))
    taken = F.pmod(F.xxhash64(F.lit(seed), "draw", "slot"), F.col("days")).cast("int")
    each = F.explode(F.sequence(F.lit(1), F.lit(draws))).alias("draw")
    drawn = (days.select(F.col("day").alias("slot"), "days", each)
             .select("draw", taken.alias("day")).join(F.broadcast(days), "day").groupBy("draw"))
    cells = range(len(STRATEGIES))
    means = drawn.agg(*[F.try_divide(F.sum(f"s{i}"), F.sum(f"n{i}")).alias(f"m{i}") for i in cells])
    ends = [(1 - level) / 2, (1 + level) / 2]
    bounds = means.agg(*[F.percentile(f"m{i}", F.array(*map(F.lit, ends))).alias(f"b{i}") for i in cells])
    rows = bounds.select(F.explode(F.array(*[
        F.struct(F.lit(name).alias("strategy"), F.col(f"b{i}").alias("b"))
        for i, (name, *_) in enumerate(STRATEGIES)])).alias("c")).select("c.*")
    return strategy_summary(holdout, cost).join(F.broadcast(rows), "strategy").select(
        "strategy", "trades", "net_avg_return", F.col("b")[0].alias("low"), F.col("b")[1].alias("high"))


def ranking_quality(holdout: DataFrame, bins: int = 1000) -> DataFrame:
    """How well prob_up ranks rows (auc) and how near it is to a true chance.

    auc is the share of pairs of a riser and another row in which the riser has
    the higher prob_up, ties counting half. Rows are counted in bins between
    quantiles of the risers' prob_up, and the quantiles themselves are bins of
    their own, so equal values never part. Pairs within a bin count half: as no
    bin between quantiles holds much more than 1 / ``bins`` of the risers, the
    error stays near half of that. The calibration error is taken over ten equal
    ranges of prob_up.
    """
    up = F.col("target") == 1
    cuts = holdout.where(up).agg(F.percentile_approx(
        "prob_up", [i / bins for i in range(bins + 1)], 20 * bins)).first()[0]
    cuts = sorted(set(cuts or [0.5]))
    known = Bucketizer(splits=[float("-inf"), *cuts, float("inf")], inputCol="prob_up", outputCol="_bin")
    at = F.col("_bin").cast("int")
    own = F.get(F.array(*map(F.lit, cuts)), at - 1)
    counted = (known.transform(holdout.select("prob_up", "target")).groupBy(
        at.alias("bin"), F.coalesce(F.col("prob_up") > own, F.lit(True)).alias("above"))
        .agg(F.count_if(up).alias("up"), F.count_if(~up).alias("down")))
    below = Window.orderBy("bin", "above").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("up") * (F.coalesce(F.sum("down").over(below), F.lit(0)) + F.col("down") / 2)
    auc = counted.withColumn("won", won).agg(
        F.try_divide(F.sum("won"), F.sum("up").cast("double") * F.sum("down")).alias("auc"))
    tenth = F.least(F.floor(F.col("prob_up") * 10), F.lit(9))
    ranges = holdout.groupBy(tenth.alias("tenth")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("prob_up").alias("p"), F.sum("target").alias("t"),
        F.sum((F.col("prob_up") - F.col("target")) ** 2).alias("square"))
    quality = ranges.agg(
        F.try_divide(F.sum("square"), F.sum("n")).alias("brier_score"),
        F.try_divide(F.sum(F.abs(F.col("p") - F.col("t"))), F.sum("n")).alias("calibration_error"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("test_rows"))
    one = F.lit(1).alias("one")
    return auc.select("*", one).join(quality.select("*", one), "one").select("auc", *quality.columns)


def holdout_price_metrics(holdout: DataFrame) -> DataFrame:
    """Return and implied-price MAE/RMSE and direction accuracy (p unbounded)."""
    p, r, close = F.col("p"), F.col("r"), F.col("close")
    price_err = close * (1 + p) - close * (1 + r)
    return holdout.agg(
        F.avg(F.abs(p - r)).alias("return_mae"),
        F.sqrt(F.avg((p - r) * (p - r))).alias("return_rmse"),
        F.avg(F.abs(price_err)).alias("price_mae"),
        F.sqrt(F.avg(price_err * price_err)).alias("price_rmse"),
        F.avg(F.when(F.when(p > 0, 1).otherwise(0) == F.col("target"), 1.0).otherwise(0.0))
        .alias("direction_accuracy"),
        F.count(F.lit(1)).alias("test_rows"))


def classifier_metrics(holdout: DataFrame) -> DataFrame:
    """Accuracy and positive-class precision of prob_up > 0.5 (precision 0
    when nothing is predicted positive)."""
    pred = F.when(F.col("prob_up") > 0.5, 1).otherwise(0)
    return holdout.agg(
        F.avg(F.when(pred == F.col("target"), 1.0).otherwise(0.0)).alias("accuracy"),
        F.coalesce(F.try_divide(F.count_if((pred == 1) & (F.col("target") == 1)).cast("double"),
                                F.count_if(pred == 1).cast("double")), F.lit(0.0)).alias("precision"),
        F.count(F.lit(1)).alias("test_rows"))


def regression_metrics(holdout: DataFrame) -> DataFrame:
    p, r = F.col("p"), F.col("r")
    return holdout.agg(
        F.avg(F.abs(p - r)).alias("mae"),
        F.sqrt(F.avg((p - r) * (p - r))).alias("rmse"),
        F.count(F.lit(1)).alias("test_rows"))
