"""The market-data plans' results stated in plain SQL, used as independent checks.

Each constant states in plain SQL what the matching plan in
``tidemark.plans.market`` returns, over views named after the input tables.
The statements run unchanged on DuckDB.
"""

# Valid stored rows and dated download rows as bar candidates, prices with
# NaN and infinities nulled.
CANDIDATES = """
cand AS (
  SELECT code, TRY_CAST(date AS DATE) AS date,
         CASE WHEN NOT isfinite(open) THEN NULL ELSE open END AS open,
         CASE WHEN NOT isfinite(high) THEN NULL ELSE high END AS high,
         CASE WHEN NOT isfinite(low) THEN NULL ELSE low END AS low,
         CASE WHEN NOT isfinite(close) THEN NULL ELSE close END AS close,
         volume, 0 AS prio, CAST(NULL AS TIMESTAMPTZ) AS fetched_at, CAST(NULL AS BIGINT) AS run_id
  FROM stored_bars
  WHERE regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(date AS DATE) IS NOT NULL
  UNION ALL
  SELECT regexp_replace(regexp_replace(ticker, '^\\s+|\\s+$', '', 'g'), '\\.TWO?$', '') AS code, date,
         CASE WHEN NOT isfinite(open) THEN NULL ELSE open END,
         CASE WHEN NOT isfinite(high) THEN NULL ELSE high END,
         CASE WHEN NOT isfinite(low) THEN NULL ELSE low END,
         CASE WHEN NOT isfinite(close) THEN NULL ELSE close END,
         volume, 1, fetched_at, run_id
  FROM bar_downloads WHERE date IS NOT NULL
)"""

_NULL_COUNT = """(CAST(open IS NULL AS INT) + CAST(high IS NULL AS INT) + CAST(low IS NULL AS INT)
  + CAST(close IS NULL AS INT) + CAST(volume IS NULL AS INT))"""

# Bar table where the first-seen bar wins (stored, then earliest download).
BARS_FIRST_SEEN = f"""
WITH {CANDIDATES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, date
                               ORDER BY prio, fetched_at, run_id, nnull, open NULLS FIRST,
                                        high NULLS FIRST, low NULLS FIRST, close NULLS FIRST,
                                        volume NULLS FIRST) AS rn
  FROM (SELECT *, {_NULL_COUNT} AS nnull FROM cand)
)
SELECT code, date, open, high, low, close, volume FROM ranked WHERE rn = 1
"""

# Bar table where the latest download wins, stored rows filling the rest.
BARS_LATEST_WINS = f"""
WITH {CANDIDATES},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, date
                               ORDER BY prio DESC, fetched_at DESC, run_id DESC, nnull,
                                        open DESC NULLS LAST, high DESC NULLS LAST,
                                        low DESC NULLS LAST, close DESC NULLS LAST,
                                        volume DESC NULLS LAST) AS rn
  FROM (SELECT *, {_NULL_COUNT} AS nnull FROM cand)
)
SELECT code, date, open, high, low, close, volume FROM ranked WHERE rn = 1
"""

# Stored closes that differ from the latest download's close.
BAR_CONFLICTS = f"""
WITH {CANDIDATES},
s AS (SELECT code, date, min(close) AS stored_close FROM cand WHERE prio = 0 GROUP BY code, date),
d AS (
  SELECT code, date, close AS latest_close, fetched_at AS latest_fetched_at,
         row_number() OVER (PARTITION BY code, date ORDER BY fetched_at DESC, run_id DESC) AS rn
  FROM cand WHERE prio = 1
)
SELECT s.code, s.date, stored_close, latest_close, latest_fetched_at,
       latest_close / NULLIF(stored_close, 0) - 1 AS rel_change
FROM s JOIN d ON s.code = d.code AND s.date = d.date AND d.rn = 1
WHERE stored_close IS NOT NULL AND latest_close IS NOT NULL AND stored_close <> latest_close
"""

# Rows failing validation, one reason each.
DOWNLOAD_VALIDATION = """
SELECT * FROM (
  SELECT 'stored' AS source, code, CAST(NULL AS BIGINT) AS run_id, date AS raw_date,
         CASE WHEN NOT (coalesce(regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                        AND TRY_CAST(date AS DATE) IS NOT NULL) THEN 'invalid_date'
              WHEN close IS NULL OR NOT isfinite(close) THEN 'missing_close'
              WHEN volume IS NULL THEN 'missing_volume' END AS reason
  FROM stored_bars
  UNION ALL
  SELECT 'download', ticker, run_id, strftime(date, '%Y-%m-%d'),
         CASE WHEN date IS NULL THEN 'invalid_date'
              WHEN close IS NULL OR NOT isfinite(close) THEN 'missing_close'
              WHEN volume IS NULL THEN 'missing_volume' END
  FROM bar_downloads
) WHERE reason IS NOT NULL
"""

# The 22 indicators over the first-seen bars, complete rows only.
_INDICATORS = f"""
bars AS ({BARS_FIRST_SEEN}),
l0 AS (
  SELECT code, date, close, volume, CAST(volume AS DOUBLE) AS vol,
         close - lag(close) OVER w AS chg
  FROM bars WINDOW w AS (PARTITION BY code ORDER BY date)
),
l1 AS (
  SELECT *,
    CASE WHEN count(close) OVER w5 = 5 THEN avg(close) OVER w5 END AS ma5,
    CASE WHEN count(close) OVER w20 = 20 THEN avg(close) OVER w20 END AS ma20,
    CASE WHEN count(close) OVER w60 = 60 THEN avg(close) OVER w60 END AS ma60,
    close / NULLIF(lag(close, 1) OVER w, 0) - 1 AS "return",
    vol / NULLIF(lag(vol, 1) OVER w, 0) - 1 AS vol_change,
    close / NULLIF(lag(close, 3) OVER w, 0) - 1 AS return_3d,
    close / NULLIF(lag(close, 5) OVER w, 0) - 1 AS return_5d,
    close / NULLIF(lag(close, 10) OVER w, 0) - 1 AS return_10d,
    CASE WHEN count(chg) OVER w14 = 14
         THEN avg(CASE WHEN chg > 0 THEN chg ELSE 0 END) OVER w14 END AS gain,
    CASE WHEN count(chg) OVER w14 = 14
         THEN avg(CASE WHEN chg < 0 THEN -chg ELSE 0 END) OVER w14 END AS loss,
    vol / NULLIF(CASE WHEN count(vol) OVER w20 = 20 THEN avg(vol) OVER w20 END, 0) AS volume_ratio,
    lead(close) OVER w AS next_close
  FROM l0
  WINDOW w AS (PARTITION BY code ORDER BY date),
         w5 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w14 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW),
         w60 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 59 PRECEDING AND CURRENT ROW)
),
l2 AS (
  SELECT *,
    100 - 100 / (1 + gain / NULLIF(loss, 0)) AS rsi14,
    CASE WHEN count("return") OVER w20 = 20 THEN stddev_samp("return") OVER w20 END AS volatility20,
    CASE WHEN count("return") OVER w5 = 5 THEN stddev_samp("return") OVER w5 END AS vol_5d,
    CASE WHEN count("return") OVER w10 = 10 THEN stddev_samp("return") OVER w10 END AS vol_10d,
    ma20 - lag(ma20) OVER w AS ma20_slope,
    ma60 - lag(ma60) OVER w AS ma60_slope,
    (close - ma20) / NULLIF(ma20, 0) AS ma20_gap,
    (close - ma60) / NULLIF(ma60, 0) AS ma60_gap
  FROM l1
  WINDOW w AS (PARTITION BY code ORDER BY date),
         w5 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 4 PRECEDING AND CURRENT ROW),
         w10 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 9 PRECEDING AND CURRENT ROW),
         w20 AS (PARTITION BY code ORDER BY date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
),
l3 AS (
  SELECT *, rsi14 - lag(rsi14) OVER (PARTITION BY code ORDER BY date) AS rsi_trend FROM l2
),
feat AS (
  SELECT code, date, close, volume, ma5, ma20, ma60, rsi14, "return", vol_change, volatility20,
         1.0::DOUBLE AS industryscore, ma20_slope, ma60_slope, return_5d AS price_trend_5d,
         return_10d AS price_trend_10d, rsi_trend, "return" AS return_1d, return_3d, return_5d,
         return_10d, vol_5d, vol_10d, ma20_gap, ma60_gap, volume_ratio
  FROM l3
  WHERE close IS NOT NULL AND ma5 IS NOT NULL AND ma20 IS NOT NULL AND ma60 IS NOT NULL
    AND rsi14 IS NOT NULL AND "return" IS NOT NULL AND vol_change IS NOT NULL
    AND volatility20 IS NOT NULL AND ma20_slope IS NOT NULL AND ma60_slope IS NOT NULL
    AND return_5d IS NOT NULL AND return_10d IS NOT NULL AND rsi_trend IS NOT NULL
    AND return_3d IS NOT NULL AND vol_5d IS NOT NULL AND vol_10d IS NOT NULL
    AND ma20_gap IS NOT NULL AND ma60_gap IS NOT NULL AND volume_ratio IS NOT NULL
)"""

FEATURE_TABLE = f"WITH {_INDICATORS} SELECT * FROM feat"

# Each security's newest complete feature row.
LATEST_FEATURES = f"""
WITH {_INDICATORS}
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY code ORDER BY date DESC) AS rn FROM feat
) WHERE rn = 1
"""

# Next-bar labels for every bar.
NEXT_DAY_LABELS = f"""
WITH bars AS ({BARS_FIRST_SEEN}),
n AS (SELECT code, date, close, lead(close) OVER (PARTITION BY code ORDER BY date) AS next_close FROM bars)
SELECT code, date, next_close,
       CAST(CASE WHEN next_close > close THEN 1 ELSE 0 END AS INTEGER) AS target,
       CASE WHEN (next_close - close) / NULLIF(close, 0) > 0.1 THEN 0.1
            WHEN (next_close - close) / NULLIF(close, 0) < -0.1 THEN -0.1
            ELSE (next_close - close) / NULLIF(close, 0) END AS target_return
FROM n
"""

# Bars that downloads arriving from July 2026 on add to, or alter in, the table
# merged from the earlier ones.
BAR_CHANGES = f"""
WITH early AS (
  SELECT * FROM bar_downloads WHERE run_id NOT IN (
    SELECT run_id FROM download_arrivals WHERE arrived_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
),
old AS ({BARS_FIRST_SEEN.replace("FROM bar_downloads", "FROM early")}),
new AS ({BARS_FIRST_SEEN})
SELECT new.code, new.date, CASE WHEN old.code IS NULL THEN 'insert' ELSE 'replace' END AS change,
       new.open, new.high, new.low, new.close, new.volume
FROM new LEFT JOIN old ON new.code = old.code AND new.date = old.date
WHERE old.code IS NULL
   OR (new.open, new.high, new.low, new.close, new.volume)
      IS DISTINCT FROM (old.open, old.high, old.low, old.close, old.volume)
"""

# How late each download arrived, and the first-seen bars it supplies.
ARRIVAL_LAG = f"""
WITH {CANDIDATES},
d AS (
  SELECT DISTINCT c.run_id, c.fetched_at, c.code, c.date, a.arrived_at
  FROM cand c LEFT JOIN download_arrivals a ON a.run_id = c.run_id WHERE c.prio = 1
),
runs AS (
  SELECT run_id, fetched_at, code, arrived_at, count(*) AS bars FROM d GROUP BY ALL
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY code, date ORDER BY fetched_at, run_id) AS rn,
         min(arrived_at) OVER (PARTITION BY code, date) AS first_arrival
  FROM d
),
won AS (
  SELECT run_id, fetched_at, code, count(*) AS bars_won,
         count(*) FILTER (WHERE first_arrival < arrived_at) AS bars_taken_over
  FROM ranked WHERE rn = 1 AND (code, date) NOT IN (SELECT (code, date) FROM cand WHERE prio = 0)
  GROUP BY ALL
)
SELECT r.run_id, r.fetched_at, r.code, r.arrived_at,
       (epoch_us(r.arrived_at) - epoch_us(r.fetched_at)) / 1e6 AS lag_seconds,
       CASE WHEN r.arrived_at IS NOT NULL THEN EXISTS (
         SELECT 1 FROM runs o WHERE o.code = r.code AND o.fetched_at > r.fetched_at
                                AND o.arrived_at < r.arrived_at) END AS late,
       r.bars, coalesce(w.bars_won, 0) AS bars_won, coalesce(w.bars_taken_over, 0) AS bars_taken_over
FROM runs r LEFT JOIN won w ON w.run_id = r.run_id AND w.fetched_at = r.fetched_at AND w.code = r.code
"""
