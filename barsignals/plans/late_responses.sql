-- late_responses: DuckDB statement of the same result, over the landed tables as views.
SELECT DISTINCT response_id, symbol, batch_id, fetched_at,
       CAST(date_diff('day', strptime(substr(CAST(batch_id AS VARCHAR), 1, 8), '%Y%m%d')::DATE, CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS days_late
FROM candle_responses
WHERE CAST(timezone('UTC', fetched_at) AS DATE) > strptime(substr(CAST(batch_id AS VARCHAR), 1, 8), '%Y%m%d')::DATE
