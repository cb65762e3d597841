"""The refresh plans' results stated in plain SQL, used as independent checks.

Like those in ``market_sql``, the statements run unchanged on DuckDB over views
named after the input tables.
"""

from tidemark.plans.market_sql import CANDIDATES, BARS_FIRST_SEEN, FEATURE_TABLE

# Feature rows with a bar among their last 61 whose close or volume is changed by
# the downloads arriving from July 2026 on.
FEATURE_CHANGES = f"""
WITH early AS (
  SELECT * FROM bar_downloads WHERE run_id NOT IN (
    SELECT run_id FROM download_arrivals WHERE arrived_at >= TIMESTAMPTZ '2026-07-01 00:00:00+00')
),
old_bars AS ({BARS_FIRST_SEEN.replace("FROM bar_downloads", "FROM early")}),
new_bars AS ({BARS_FIRST_SEEN}),
old_rows AS ({FEATURE_TABLE.replace("FROM bar_downloads", "FROM early")}),
new_rows AS ({FEATURE_TABLE}),
marked AS (
  SELECT n.code, n.date, max(CASE WHEN o.code IS NULL OR (n.close, n.volume) IS DISTINCT FROM (o.close, o.volume)
                                  THEN 1 ELSE 0 END)
         OVER (PARTITION BY n.code ORDER BY n.date ROWS BETWEEN 60 PRECEDING AND CURRENT ROW) AS affected
  FROM new_bars n LEFT JOIN old_bars o ON n.code = o.code AND n.date = o.date
)
SELECT m.code, m.date, CASE WHEN o.code IS NULL THEN 'insert' WHEN n.code IS NULL THEN 'delete' ELSE 'replace' END
       AS change, n.* EXCLUDE (code, date)
FROM marked m LEFT JOIN new_rows n ON m.code = n.code AND m.date = n.date
LEFT JOIN old_rows o ON m.code = o.code AND m.date = o.date
WHERE m.affected = 1 AND (n.code IS NOT NULL OR o.code IS NOT NULL)
"""

# First-seen bars on their security's newest price level. The sources of a code
# are numbered in order, so a bar's own source is the first that has its date.
PRICE_LEVELS = f"""
WITH {CANDIDATES},
numbered AS (SELECT *, dense_rank() OVER (PARTITION BY code ORDER BY prio, fetched_at, run_id) AS n FROM cand),
closes AS (SELECT code, n, date, min(CASE WHEN close > 0 THEN close END) AS close FROM numbered GROUP BY ALL),
kept AS (
  SELECT code, n, lead(n) OVER (PARTITION BY code ORDER BY n) AS following
  FROM closes GROUP BY code, n HAVING count(close) >= 20
),
steps AS (
  SELECT k.code, k.n, coalesce(median(b.close / a.close), 1) AS step
  FROM kept k JOIN closes a ON a.code = k.code AND a.n = k.n
  LEFT JOIN closes b ON b.code = k.code AND b.n = k.following AND b.date = a.date
  WHERE k.following IS NOT NULL GROUP BY k.code, k.n
),
own AS (SELECT code, date, min(n) AS n FROM numbered GROUP BY ALL),
levels AS (
  SELECT o.code, o.n, coalesce(product(s.step), 1) AS level
  FROM (SELECT DISTINCT code, n FROM own) o LEFT JOIN steps s ON s.code = o.code AND s.n >= o.n GROUP BY o.code, o.n
)
SELECT b.code, b.date, open * level AS open, high * level AS high, low * level AS low, close * level AS close,
       volume, level
FROM ({BARS_FIRST_SEEN}) b JOIN own USING (code, date) JOIN levels USING (code, n)
"""
