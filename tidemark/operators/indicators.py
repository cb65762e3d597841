"""Technical indicators and next-day labels over the daily bar panel.

All windows share one specification, ``partitionBy(code).orderBy(date)``, so
the whole feature table costs one shuffle and one sort. A security's
partition holds at most one row per trading day, so window partitions stay
small however large the market gets. Windows count rows (gaps are not
filled) and end at the current row; a rolling statistic is null until its
window holds n non-null values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.numeric import bound, ratio
from tidemark.schemas import FEATURES, FEATURES_13, RETURN_BOUND

# The most bars an indicator depends on, its own included: the slope of the
# 60-bar average compares two such averages, one bar apart.
LOOK_BACK = 61

def by_code():
    """Each security's bars in date order (the one window all features share)."""
    return Window.partitionBy("code").orderBy("date")


def trailing(n: int):
    return by_code().rowsBetween(-(n - 1), 0)


def full(fn, x: Column, n: int) -> Column:
    """fn(x) over the trailing n rows, null unless all n values are non-null."""
    w = trailing(n)
    return F.when(F.count(x).over(w) == n, fn(x).over(w))


def pct_change(x: Column, k: int) -> Column:
    """x / (x k rows back) - 1; null when the older value is 0 or null."""
    return ratio(x, F.lag(x, k).over(by_code())) - 1


def _positive_part(x: Column) -> Column:
    return F.when(x.isNull(), F.lit(None).cast("double")).when(x > 0, x).otherwise(F.lit(0.0))


def add_indicators(bars: DataFrame, industry_score: Column | None = None,
                   with_labels: bool = False) -> DataFrame:
    """Add the 22 indicator columns (and optionally the next-day labels).

    ``bars`` needs code, date, close and volume; other columns are carried.
    ``industry_score`` is the per-row industry score (1.0 when omitted).
    Labels are computed over every bar before any row is filtered:
    next_close, target (1 when the next close is strictly higher) and
    target_return (next-bar return bounded to ±0.10, null stays null).
    """
    close = F.col("close")
    volume = F.col("volume").cast("double")
    change = close - F.lag(close, 1).over(by_code())
    layer1 = bars.select(
        "*",
        full(F.avg, close, 5).alias("ma5"),
        full(F.avg, close, 20).alias("ma20"),
        full(F.avg, close, 60).alias("ma60"),
        pct_change(close, 1).alias("return"),
        pct_change(volume, 1).alias("vol_change"),
        pct_change(close, 3).alias("return_3d"),
        pct_change(close, 5).alias("return_5d"),
        pct_change(close, 10).alias("return_10d"),
        full(F.avg, _positive_part(change), 14).alias("_gain"),
        full(F.avg, _positive_part(-change), 14).alias("_loss"),
        ratio(volume, full(F.avg, volume, 20)).alias("volume_ratio"),
        *([F.lead(close, 1).over(by_code()).alias("next_close")] if with_labels else []),
    )
    ret = F.col("return")
    rsi = F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + ratio(F.col("_gain"), F.col("_loss")))
    layer2 = layer1.select(
        "*",
        rsi.alias("rsi14"),
        full(F.stddev_samp, ret, 20).alias("volatility20"),
        full(F.stddev_samp, ret, 5).alias("vol_5d"),
        full(F.stddev_samp, ret, 10).alias("vol_10d"),
        (F.col("ma20") - F.lag("ma20", 1).over(by_code())).alias("ma20_slope"),
        (F.col("ma60") - F.lag("ma60", 1).over(by_code())).alias("ma60_slope"),
        ratio(close - F.col("ma20"), F.col("ma20")).alias("ma20_gap"),
        ratio(close - F.col("ma60"), F.col("ma60")).alias("ma60_gap"),
    )
    layer3 = layer2.select(
        "*", (F.col("rsi14") - F.lag("rsi14", 1).over(by_code())).alias("rsi_trend"))
    score = industry_score if industry_score is not None else F.lit(1.0)
    out = layer3.select(
        "*",
        F.col("return").alias("return_1d"),
        F.col("return_5d").alias("price_trend_5d"),
        F.col("return_10d").alias("price_trend_10d"),
        score.cast("double").alias("industryscore"),
    ).drop("_gain", "_loss")
    if with_labels:
        nxt = F.col("next_close")
        out = out.select(
            "*",
            F.when(nxt > close, 1).otherwise(0).cast("int").alias("target"),
            bound(ratio(nxt - close, close), RETURN_BOUND).alias("target_return"))
    return out


def is_complete(features: list[str]) -> Column:
    """Whether the close and the given features are all non-null."""
    cond = F.col("close").isNotNull()
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def complete_rows(df: DataFrame, features: list[str]) -> DataFrame:
    return df.where(is_complete(features))


FEATURE_TABLE_COLUMNS = ["code", "date", "close", "volume"] + FEATURES
FEATURE_TABLE_13_COLUMNS = ["code", "date", "close", "volume"] + FEATURES_13


def feature_table(bars: DataFrame) -> DataFrame:
    """The 22 indicators for every complete bar row (industry score 1.0)."""
    return complete_rows(add_indicators(bars), FEATURES).select(*FEATURE_TABLE_COLUMNS)


def changed_features(saved: DataFrame, bars: DataFrame, moved: DataFrame) -> DataFrame:
    """Feature rows that new or restated bars affect, computed anew.

    ``saved`` is the feature table before, ``bars`` the bar table after the
    change, and ``moved`` holds code and date of the bars whose close or volume is
    new. No indicator looks back over more than ``LOOK_BACK`` bars, so only rows
    that close behind a moved bar can differ. They are computed from the bars
    they look back on; all other bars are dropped before the indicators.
    Columns: those of ``saved`` and change: 'insert', 'replace', or 'delete' for
    a row that is no longer complete, whose other columns are null.
    """
    marks = moved.select("code", "date", F.lit(1).alias("_moved"))
    near = (bars.join(F.broadcast(moved.select("code").distinct()), "code", "left_semi")
            .select("code", "date", "close", "volume").join(marks, ["code", "date"], "left")
            .withColumn("_affected", F.count("_moved").over(trailing(LOOK_BACK)) > 0))
    ahead = by_code().rowsBetween(0, LOOK_BACK - 1)
    used = near.withColumn("_used", F.max("_affected").over(ahead)).where("_used")
    rows = add_indicators(used).where("_affected")
    before = saved.select("code", "date", F.lit(True).alias("_before"))
    rows = rows.join(before, ["code", "date"], "left").withColumn("_now", is_complete(FEATURES))
    change = (F.when(F.col("_now") & F.col("_before").isNotNull(), "replace").when(F.col("_now"), "insert")
              .when(F.col("_before").isNotNull(), "delete"))
    return (rows.withColumn("change", change).where("change is not null")
            .select("code", "date", *[F.when(F.col("_now"), F.col(c)).alias(c) for c in FEATURE_TABLE_COLUMNS[2:]],
                    "change"))


def next_day_labels(bars: DataFrame) -> DataFrame:
    """Next-bar direction and bounded return for every bar, before filtering."""
    close = F.col("close")
    nxt = F.lead(close, 1).over(by_code())
    with_next = bars.select("code", "date", "close", nxt.alias("next_close"))
    return with_next.select(
        "code", "date", "next_close",
        F.when(F.col("next_close") > close, 1).otherwise(0).cast("int").alias("target"),
        bound(ratio(F.col("next_close") - close, close), RETURN_BOUND).alias("target_return"))


def latest_rows(df: DataFrame) -> DataFrame:
    """Each code's row with the greatest date (a per-code partial aggregate)."""
    cols = [c for c in df.columns if c != "code"]
    return (df.groupBy("code").agg(F.max(F.struct("date", *[c for c in cols if c != "date"])).alias("w"))
            .select("code", *[F.col(f"w.{c}").alias(c) for c in cols]))
