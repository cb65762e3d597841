"""Column lists and constants shared by the operators."""

from __future__ import annotations

# The 22 model features, in the configured order the models are trained on.
FEATURES = [
    "ma5", "ma20", "ma60", "rsi14", "return", "vol_change", "volatility20",
    "industryscore", "ma20_slope", "ma60_slope", "price_trend_5d",
    "price_trend_10d", "rsi_trend", "return_1d", "return_3d", "return_5d",
    "return_10d", "vol_5d", "vol_10d", "ma20_gap", "ma60_gap", "volume_ratio",
]

# The batch feature builder's reduced set: the first thirteen features.
FEATURES_13 = FEATURES[:13]

LABELS = ["target", "target_return"]

BAR_COLUMNS = ["code", "date", "open", "high", "low", "close", "volume"]

UNIVERSE_COLUMNS = ["code", "name", "market", "industry", "ticker", "ordinal"]

META_COLUMNS = ["name", "market", "industry", "ticker", "ordinal"]

PREDICTION_COLUMNS = [
    "date", "code", "name", "market", "industry", "ticker", "close", "ma20",
    "ma60", "rsi14", "prob_up", "pred_return", "pred_price", "signal",
    "setup_quality",
]

HISTORY_COLUMNS = [
    "prediction_date", "target_date", "symbol", "today_close",
    "predicted_close", "predicted_return", "predicted_direction",
]

EVALUATION_COLUMNS = [
    "prediction_date", "target_date", "actual_date", "symbol", "today_close",
    "predicted_close", "actual_close", "predicted_direction",
    "actual_direction", "direction_correct", "abs_error", "pct_error",
]

# Forecasts for a holiday, reconciled on the next session.
SETTLEMENT_COLUMNS = [
    "prediction_date", "target_date", "session_date", "symbol", "today_close",
    "predicted_close", "actual_close", "predicted_direction",
    "actual_direction", "direction_correct", "abs_error", "pct_error",
]

# Forecasts without a close on their date, reconciled with the next one.
DELAYED_COLUMNS = [
    "prediction_date", "target_date", "settled_date", "waited_days", "symbol",
    "today_close", "predicted_close", "actual_close", "predicted_direction",
    "actual_direction", "direction_correct", "abs_error", "pct_error",
]

STRATEGY_COLUMNS = [
    "strategy", "threshold", "trend_filter", "trades", "win_rate",
    "avg_return", "total_return", "net_avg_return", "net_total_return",
]

# Bound applied to next-day return labels and predicted returns.
RETURN_BOUND = 0.10

# Trading cost charged per trade in strategy reports.
COST_PER_TRADE = 0.0015

# Thresholds of the predicted-return sweep.
SWEEP_THRESHOLDS = [0.01, 0.015, 0.02, 0.025, 0.03, 0.04, 0.05]
