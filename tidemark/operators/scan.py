"""The daily scan: score each security's latest complete row, label, rank.

Scores arrive as columns ``prob_up`` (class-1 probability) and
``raw_pred_return`` (unbounded predicted next-day return) on feature rows;
the trained models in ``tidemark.operators.models`` produce them. Everything
here is keyed by security and bounded by the universe (at most 10,000
four-digit codes), which is why the day's ranking may use one ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.dates import next_weekday
from tidemark.functions.formatting import num_text, pct_text, security_label
from tidemark.functions.numeric import bound
from tidemark.functions.signals import (probability_band, probability_tone, setup_quality,
                                        signal_weight, trading_signal)
from tidemark.functions.text import strip_ws
from tidemark.schemas import HISTORY_COLUMNS, PREDICTION_COLUMNS, RETURN_BOUND


def downloaded_tickers(downloads: DataFrame) -> DataFrame:
    """Distinct trimmed tickers that returned at least one dated bar.

    Tickers are de-duplicated as written first, so trimming runs once per
    distinct ticker rather than once per downloaded row."""
    raw = downloads.where(F.col("date").isNotNull()).select("ticker").distinct()
    return raw.select(strip_ws(F.col("ticker")).alias("ticker")).distinct()


def scan_rows(latest: DataFrame, universe: DataFrame, downloads: DataFrame) -> DataFrame:
    """Latest feature rows of universe securities whose download succeeded,
    with the universe's name, market, industry and ticker."""
    eligible = universe.join(downloaded_tickers(downloads), "ticker", "left_semi")
    meta = F.broadcast(eligible.select("code", "name", "market", "industry", "ticker"))
    return latest.join(meta, "code")


def with_signals(df: DataFrame) -> DataFrame:
    """Add pred_return (bounded), pred_price, signal and setup_quality."""
    pred = bound(F.col("raw_pred_return"), RETURN_BOUND)
    out = df.withColumn("pred_return", pred)
    return out.select(
        "*",
        (F.col("close") * (F.lit(1.0) + F.col("pred_return"))).alias("pred_price"),
        trading_signal(F.col("pred_return"), F.col("prob_up"), F.col("close"),
                       F.col("ma20"), F.col("ma60")).alias("signal"),
        setup_quality(F.col("pred_return")).alias("setup_quality"))


def daily_predictions(scored_rows: DataFrame) -> DataFrame:
    """The 15-column prediction table from scored scan rows."""
    return with_signals(scored_rows).select(*PREDICTION_COLUMNS)


def _rank_order() -> list[Column]:
    return [signal_weight(F.col("signal")).desc(), F.col("pred_return").desc(),
            F.col("prob_up").desc(), F.col("code").asc()]


def rank_predictions(predictions: DataFrame) -> DataFrame:
    """Predictions with a consecutive rank: signal weight, then predicted
    return, then probability, descending; code breaks ties."""
    return predictions.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order()))
                                  .cast("bigint"))


def top_candidates(predictions: DataFrame, n: int = 10) -> DataFrame:
    """The n best-ranked predictions, whatever their signal."""
    return rank_predictions(predictions).where(F.col("rank") <= n)


def failure_report(universe: DataFrame, downloads: DataFrame, feature_codes: DataFrame,
                   predictions: DataFrame) -> DataFrame:
    """One reason per universe security the scan could not score.

    download_failed: no dated download row for its ticker (even when stored
    bars exist); feature_failed: no complete feature row; predict_failed: a
    non-finite score.
    """
    has_dl = downloaded_tickers(downloads).select("ticker", F.lit(True).alias("_dl"))
    has_feat = feature_codes.select("code").distinct().select("code", F.lit(True).alias("_ft"))
    missing = universe.select("code", "ticker").join(predictions.select("code"), "code", "left_anti")
    reason = (F.when(F.col("_dl").isNull(), F.lit("download_failed"))
              .when(F.col("_ft").isNull(), F.lit("feature_failed"))
              .otherwise(F.lit("predict_failed: non-finite score")))
    return (missing.join(has_dl, "ticker", "left").join(has_feat, "code", "left")
            .select("code", "ticker", reason.alias("reason")))


def probability_bands(predictions: DataFrame) -> DataFrame:
    return predictions.select("code", "prob_up",
                              probability_band(F.col("prob_up")).alias("band"),
                              probability_tone(F.col("prob_up")).alias("tone"))


def weighted_scores(predictions: DataFrame, weights: DataFrame) -> DataFrame:
    """prob_up times the user's industry weight (1.0 without a row); the
    weights table holds one row per industry and is broadcast."""
    w = F.broadcast(weights.select("industry", F.col("weight").alias("_w")))
    return (predictions.join(w, "industry", "left")
            .select("code", "industry", "prob_up",
                    F.coalesce("_w", F.lit(1.0)).alias("weight"))
            .withColumn("weighted_score", F.col("prob_up") * F.col("weight")))


def report_projection(top: DataFrame) -> DataFrame:
    """Display rows for ranked candidates."""
    return top.select(
        "rank",
        security_label(F.col("code"), F.col("name"), F.col("industry")).alias("security"),
        "signal",
        pct_text(F.col("prob_up")).alias("prob_up_pct"),
        pct_text(F.col("pred_return")).alias("pred_return_pct"),
        num_text(F.col("close")).alias("close_text"),
        num_text(F.col("pred_price")).alias("pred_price_text"))


def signal_history(scored_features: DataFrame) -> DataFrame:
    """Signal and setup quality for every scored historical feature row."""
    return with_signals(scored_features).select(
        "code", "date", "prob_up", "pred_return", "signal", "setup_quality")


def candidate_history(signals: DataFrame, n: int = 10) -> DataFrame:
    """The scanner's ranking replayed per date: the n best per date.

    A per-date window with a rank filter is planned as a group limit, so each
    date keeps only n rows before the full sort.
    """
    w = Window.partitionBy("date").orderBy(*_rank_order())
    return (signals.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= n)
            .select("date", "rank", "code", "signal", "pred_return", "prob_up"))


def forecast_fields(today_close: Column, predicted_close: Column) -> list[Column]:
    """predicted_return (0 when today's close is 0) and predicted_direction."""
    ret = F.when(today_close == 0, F.lit(0.0)).otherwise(
        (predicted_close - today_close) / today_close)
    direction = F.when(predicted_close >= today_close, F.lit("UP")).otherwise(F.lit("DOWN"))
    return [ret.alias("predicted_return"), direction.alias("predicted_direction")]


def scan_forecasts(predictions: DataFrame, run_date) -> DataFrame:
    """Forecast records of one scan run: target date is the next weekday."""
    run = F.lit(run_date).cast("date")
    return predictions.select(
        run.alias("prediction_date"), next_weekday(run).alias("target_date"),
        F.col("ticker").alias("symbol"), F.col("close").alias("today_close"),
        F.col("pred_price").alias("predicted_close"),
        *forecast_fields(F.col("close"), F.col("pred_price"))).select(*HISTORY_COLUMNS)



def signal_changes(signals: DataFrame) -> DataFrame:
    """Rows where a security's signal differs from its previous row's (the
    first row of each security counts as a change). A per-security window:
    one row per trading day. Columns: code, date, previous_signal, signal,
    pred_return, prob_up."""
    w = Window.partitionBy("code").orderBy("date")
    prev = signals.withColumn("previous_signal", F.lag("signal").over(w))
    return (prev.where(F.col("previous_signal").isNull() | (F.col("previous_signal") != F.col("signal")))
            .select("code", "date", "previous_signal", "signal", "pred_return", "prob_up"))
