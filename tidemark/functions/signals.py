"""Trading signal, setup quality and probability labels.

Thresholds (values the screen's users know by heart):
- STRONG BUY: predicted return >= 0.03, uptrend and up-probability >= 0.55
- BUY: predicted return >= 0.02 and uptrend
- WATCH: predicted return >= 0.015 and close above its 20-bar average
- otherwise NO BUY. An uptrend is close > ma20 and ma20 > ma60.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRONG_BUY_RETURN = 0.03
STRONG_BUY_PROB = 0.55
BUY_RETURN = 0.02
WATCH_RETURN = 0.015

# Ranking weight of each signal; anything else weighs 0.
SIGNAL_WEIGHTS = {"STRONG BUY": 3, "BUY": 2, "WATCH": 1}


def uptrend(close: Column, ma20: Column, ma60: Column) -> Column:
    return (close > ma20) & (ma20 > ma60)


def _true(c: Column) -> Column:
    """A comparison where null counts as false."""
    return F.coalesce(c, F.lit(False))


def trading_signal(pred_return: Column, prob_up: Column, close: Column,
                   ma20: Column, ma60: Column, no_data_label: str | None = None) -> Column:
    """First matching signal; with ``no_data_label`` a null return gives it."""
    up = _true(uptrend(close, ma20, ma60))
    sig = (F.when(_true(pred_return >= STRONG_BUY_RETURN) & up & _true(prob_up >= STRONG_BUY_PROB),
                  F.lit("STRONG BUY"))
           .when(_true(pred_return >= BUY_RETURN) & up, F.lit("BUY"))
           .when(_true(pred_return >= WATCH_RETURN) & _true(close > ma20), F.lit("WATCH"))
           .otherwise(F.lit("NO BUY")))
    if no_data_label is not None:
        sig = F.when(pred_return.isNull(), F.lit(no_data_label)).otherwise(sig)
    return sig


# How the dashboard colours and explains each signal.
SIGNAL_NOTES = {
    "STRONG BUY": ("bull", "Predicted return > 3%, trend is strong (Close > MA20 > MA60), "
                           "and probability supports entry."),
    "BUY": ("bull", "Predicted return > 2% and trend filter passes (Close > MA20 > MA60)."),
    "WATCH": ("neutral", "Predicted return is decent, but trend strength is not fully confirmed yet."),
    "NO BUY": ("bear", "Predicted return is too low or trend filter does not pass."),
    "NO DATA": ("neutral", "No prediction data available."),
}


def _note(signal: Column, which: int) -> Column:
    pairs = [F.lit(x) for name, note in SIGNAL_NOTES.items() for x in (name, note[which])]
    return F.create_map(*pairs)[signal]


def signal_tone(signal: Column) -> Column:
    return _note(signal, 0)


def signal_reason(signal: Column) -> Column:
    return _note(signal, 1)


def setup_quality(pred_return: Column) -> Column:
    return (F.when(pred_return.isNull(), F.lit("No Signal"))
            .when(pred_return >= STRONG_BUY_RETURN, F.lit("High-conviction setup"))
            .when(pred_return >= BUY_RETURN, F.lit("Valid buy setup"))
            .when(pred_return >= WATCH_RETURN, F.lit("Watchlist candidate"))
            .otherwise(F.lit("Weak setup")))


def signal_weight(signal: Column) -> Column:
    out = F.lit(0)
    for name, weight in sorted(SIGNAL_WEIGHTS.items(), key=lambda kv: kv[1]):
        out = F.when(signal == F.lit(name), F.lit(weight)).otherwise(out)
    return out


def probability_band(prob: Column) -> Column:
    return (F.when(prob.isNull(), F.lit("No Data"))
            .when(prob >= 0.7, F.lit("Strong Bullish"))
            .when(prob >= 0.55, F.lit("Bullish"))
            .when(prob >= 0.45, F.lit("Neutral"))
            .when(prob >= 0.3, F.lit("Bearish"))
            .otherwise(F.lit("Strong Bearish")))


def probability_tone(prob: Column) -> Column:
    return (F.when(prob.isNull(), F.lit("neutral"))
            .when(prob >= 0.55, F.lit("bull"))
            .when(prob >= 0.45, F.lit("neutral"))
            .otherwise(F.lit("bear")))
