-- signal_log_health: DuckDB statement of the same result, over the landed tables as views.
WITH per_row AS (
  SELECT symbol, ts, close, sma_s, sma_l, buy_signal, sell_signal, direction, ingested_at, count(*) AS n
  FROM signal_log GROUP BY ALL
),
per_ts AS (SELECT symbol, ts, sum(n) AS rows, count(*) AS variants FROM per_row GROUP BY symbol, ts),
by_ts AS (
  SELECT symbol, CAST(sum(rows) AS BIGINT) AS rows, count(*) AS bar_times, CAST(sum(rows - variants) AS BIGINT) AS exact_copies,
         count(*) FILTER (WHERE variants > 1) AS republished
  FROM per_ts GROUP BY symbol
),
by_run AS (
  SELECT symbol, count(DISTINCT CAST(timezone('UTC', ingested_at) AS DATE)) AS runs,
         min(ingested_at) AS first_ingested, max(ingested_at) AS last_ingested
  FROM signal_log GROUP BY symbol
)
SELECT t.symbol, t.rows, t.bar_times, t.exact_copies, t.republished, r.runs, r.first_ingested, r.last_ingested
FROM by_ts t JOIN by_run r USING (symbol)
