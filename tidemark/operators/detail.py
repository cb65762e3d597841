"""Per-security detail view for the dashboard.

Indicators are recomputed from each security's best price source (stored
history when long enough, else its latest download run), then joined with
the stored prediction and the latest reconciliation; the signal is
re-derived against these indicators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.signals import setup_quality, signal_reason, signal_tone, trading_signal
from tidemark.operators.bars import chosen_source_bars
from tidemark.operators.indicators import feature_table, latest_rows


def security_detail(universe: DataFrame, choice: DataFrame, stored: DataFrame,
                    latest_run: DataFrame, predictions: DataFrame,
                    latest_eval: DataFrame) -> DataFrame:
    """One row per universe security; see the module docstring."""
    bars = chosen_source_bars(choice, stored, latest_run)
    latest = latest_rows(feature_table(bars).select("code", "date", "close", "ma20", "ma60", "rsi14"))
    listed = F.broadcast(universe.select("code"))
    # Both sides are cut to listed codes, which bounds them before broadcast.
    pred = F.broadcast(predictions.join(listed, "code", "left_semi")
                       .select("code", "prob_up", "pred_return"))
    ev = F.broadcast(latest_eval.join(listed, "code", "left_semi")
                     .select("code", F.col("direction_correct").alias("last_direction_correct"),
                             F.col("abs_error").alias("last_abs_error")))
    out = (universe.select("code").join(choice.select("code", "source"), "code", "left")
           .join(latest, "code", "left").join(pred, "code", "left").join(ev, "code", "left"))
    return out.select(
        "code", "source", "date", "close", "ma20", "ma60", "rsi14", "prob_up", "pred_return",
        trading_signal(F.col("pred_return"), F.col("prob_up"), F.col("close"), F.col("ma20"),
                       F.col("ma60"), no_data_label="NO DATA").alias("signal"),
        setup_quality(F.col("pred_return")).alias("setup_quality"),
        "last_direction_correct", "last_abs_error")


def signal_reasons(details: DataFrame) -> DataFrame:
    """Each security's signal with its tone and a sentence that explains it."""
    signal = F.col("signal")
    return details.select("code", "signal", signal_tone(signal).alias("tone"), signal_reason(signal).alias("reason"))
