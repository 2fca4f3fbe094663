-- signal_log_latest: DuckDB statement of the same result, over the landed tables as views.
WITH variants AS (SELECT DISTINCT * FROM signal_log),
copies AS (SELECT symbol, ts, count(*) AS copies FROM signal_log GROUP BY symbol, ts),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY ingested_at DESC, close DESC NULLS LAST, direction ASC, buy_signal DESC, sell_signal DESC, sma_s DESC NULLS LAST, sma_l DESC NULLS LAST) AS _r
  FROM variants
)
SELECT r.symbol, r.ts, r.close, r.sma_s, r.sma_l, r.buy_signal, r.sell_signal, r.direction, r.ingested_at, c.copies
FROM ranked r JOIN copies c USING (symbol, ts) WHERE _r = 1
