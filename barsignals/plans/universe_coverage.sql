-- universe_coverage: DuckDB statement of the same result, over the landed tables as views.
WITH stored AS (
  SELECT DISTINCT nullif(regexp_extract(file_name, '/data/raw/([^/]+)\.csv$', 1), '') AS symbol FROM price_files WHERE nullif(regexp_extract(file_name, '/data/raw/([^/]+)\.csv$', 1), '') IS NOT NULL
),
listed AS (SELECT symbol, count(*) AS times_listed FROM universe GROUP BY symbol)
SELECT coalesce(l.symbol, s.symbol) AS symbol, coalesce(l.times_listed, 0) AS times_listed, s.symbol IS NOT NULL AS stored
FROM listed l FULL OUTER JOIN stored s ON l.symbol = s.symbol
