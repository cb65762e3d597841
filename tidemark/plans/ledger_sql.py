"""The ledger plans' results stated in plain SQL, used as independent checks.

Each constant states in plain SQL what the matching plan in
``tidemark.plans.ledger`` returns, over views named after the input tables.
The statements run unchanged on DuckDB.
"""

from tidemark.plans.market_sql import BARS_FIRST_SEEN

# One forecast per (symbol, target_date): latest run, then larger id.
FORECAST_HISTORY = """
WITH f AS (
  SELECT DISTINCT forecast_id, run_at, today_close, predicted_close,
         CAST(timezone('UTC', run_at) AS DATE) AS prediction_date,
         regexp_replace(symbol, '^\\s+|\\s+$', '', 'g') AS s
  FROM forecast_log
),
g AS (
  SELECT *,
    CASE WHEN regexp_full_match(s, '[0-9.]+') AND NOT regexp_matches(s, '\\.TWO?$') THEN s || '.TW'
         ELSE s END AS symbol,
    prediction_date + CAST(CASE dayofweek(prediction_date) WHEN 5 THEN 3 WHEN 6 THEN 2 ELSE 1 END
                           AS INTEGER) AS target_date
  FROM f
),
r AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, target_date
                               ORDER BY run_at DESC, forecast_id DESC) AS rn
  FROM g
)
SELECT prediction_date, target_date, symbol, today_close, predicted_close,
       CASE WHEN today_close = 0 THEN 0.0 ELSE (predicted_close - today_close) / today_close END
         AS predicted_return,
       CASE WHEN predicted_close >= today_close THEN 'UP' ELSE 'DOWN' END AS predicted_direction
FROM r WHERE rn = 1
"""

# Forecasts reconciled with the close on exactly their target date.
EVALUATION = f"""
WITH h AS ({FORECAST_HISTORY}),
b AS ({BARS_FIRST_SEEN})
SELECT h.prediction_date, h.target_date, h.target_date AS actual_date, h.symbol, h.today_close,
       h.predicted_close, b.close AS actual_close, h.predicted_direction,
       CASE WHEN b.close >= h.today_close THEN 'UP' ELSE 'DOWN' END AS actual_direction,
       CAST(CASE WHEN h.predicted_direction = (CASE WHEN b.close >= h.today_close THEN 'UP' ELSE 'DOWN' END)
                 THEN 1 ELSE 0 END AS INTEGER) AS direction_correct,
       abs(h.predicted_close - b.close) AS abs_error,
       abs(h.predicted_close - b.close) / NULLIF(b.close, 0) AS pct_error
FROM h JOIN b ON regexp_replace(h.symbol, '\\.TWO?$', '') = b.code AND b.date = h.target_date
WHERE b.close IS NOT NULL
"""

PENDING_FORECASTS = f"""
WITH h AS ({FORECAST_HISTORY}), e AS ({EVALUATION})
SELECT h.* FROM h ANTI JOIN e ON h.symbol = e.symbol AND h.target_date = e.target_date
"""

ACCURACY_SUMMARY = f"""
WITH e AS ({EVALUATION}), m AS (SELECT max(target_date) AS m FROM e)
SELECT avg(abs_error) AS mae, 100 * avg(pct_error) AS mape,
       100 * avg(direction_correct) AS direction_acc, count(*) AS count,
       100 * avg(CASE WHEN target_date >= m - 7 THEN direction_correct END) AS last_7_acc,
       100 * avg(CASE WHEN target_date >= m - 30 THEN direction_correct END) AS last_30_acc
FROM e, m
"""

LATEST_EVALUATION = f"""
WITH e AS ({EVALUATION}),
r AS (
  SELECT regexp_replace(symbol, '\\.TWO?$', '') AS code, *,
         row_number() OVER (PARTITION BY regexp_replace(symbol, '\\.TWO?$', '')
                            ORDER BY target_date DESC, symbol) AS rn
  FROM e
)
SELECT * EXCLUDE (rn) FROM r WHERE rn = 1
"""

LEDGER_LISTING = f"""
WITH e AS ({EVALUATION})
SELECT row_number() OVER (ORDER BY target_date DESC, symbol) AS position,
       regexp_replace(symbol, '\\.TWO?$', '') AS code, symbol, target_date, predicted_close,
       actual_close, direction_correct, abs_error, pct_error
FROM e
"""

# Forecasts for exchange holidays, settled on the next session's close.
HOLIDAY_SETTLEMENTS = f"""
WITH p AS (
  SELECT *, CASE WHEN symbol LIKE '%.TWO' THEN 'TPEX' ELSE 'TWSE' END AS market FROM ({PENDING_FORECASTS})
),
s AS (
  SELECT p.*, (
    SELECT min(p.target_date + CAST(k AS INTEGER)) FROM range(1, 40) r(k)
    WHERE isodow(p.target_date + CAST(k AS INTEGER)) <= 5 AND NOT EXISTS (
      SELECT 1 FROM exchange_holidays h
      WHERE h.market = p.market AND h.date = p.target_date + CAST(k AS INTEGER))) AS session_date
  FROM p WHERE EXISTS (SELECT 1 FROM exchange_holidays h WHERE h.market = p.market AND h.date = p.target_date)
),
b AS ({BARS_FIRST_SEEN})
SELECT s.prediction_date, s.target_date, s.session_date, s.symbol, s.today_close, s.predicted_close,
       b.close AS actual_close, s.predicted_direction,
       CASE WHEN b.close >= s.today_close THEN 'UP' ELSE 'DOWN' END AS actual_direction,
       CAST(s.predicted_direction = (CASE WHEN b.close >= s.today_close THEN 'UP' ELSE 'DOWN' END) AS INTEGER)
         AS direction_correct,
       abs(s.predicted_close - b.close) AS abs_error,
       abs(s.predicted_close - b.close) / NULLIF(b.close, 0) AS pct_error
FROM s JOIN b ON regexp_replace(s.symbol, '\\.TWO?$', '') = b.code AND b.date = s.session_date
WHERE b.close IS NOT NULL
"""

# Pending forecasts, settled on the first close within ten days after their date.
DELAYED_SETTLEMENTS = f"""
WITH p AS ({PENDING_FORECASTS}), b AS ({BARS_FIRST_SEEN}),
s AS (
  SELECT p.*, b.date AS settled_date, b.close AS actual_close,
         row_number() OVER (PARTITION BY p.symbol, p.target_date ORDER BY b.date) AS n
  FROM p JOIN b ON regexp_replace(p.symbol, '\\.TWO?$', '') = b.code
                AND b.date > p.target_date AND b.date <= p.target_date + 10
  WHERE b.close IS NOT NULL
)
SELECT prediction_date, target_date, settled_date, CAST(settled_date - target_date AS INTEGER) AS waited_days, symbol,
       today_close, predicted_close, actual_close, predicted_direction,
       CASE WHEN actual_close >= today_close THEN 'UP' ELSE 'DOWN' END AS actual_direction,
       CAST(predicted_direction = (CASE WHEN actual_close >= today_close THEN 'UP' ELSE 'DOWN' END) AS INTEGER)
         AS direction_correct,
       abs(predicted_close - actual_close) AS abs_error,
       abs(predicted_close - actual_close) / NULLIF(actual_close, 0) AS pct_error
FROM s WHERE n = 1
"""

FORECAST_SKILL = f"""
SELECT regexp_replace(symbol, '\\.TWO?$', '') AS code, count(*) AS forecasts,
       avg(abs(predicted_close - actual_close)) AS mae, avg(abs(today_close - actual_close)) AS naive_mae,
       1 - avg(abs(predicted_close - actual_close)) / NULLIF(avg(abs(today_close - actual_close)), 0) AS skill
FROM ({EVALUATION}) WHERE today_close > 0 GROUP BY code
"""
