-- crossover_trade_returns: DuckDB statement of the same result, over the landed tables as views.
WITH lines0_raw AS (
  SELECT file_name, line_no, time AS _text, o, h, l, c, v,
         regexp_extract(trim(time), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:([ T])(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$', ['y', 'mo', 'd', 'sep', 'hh', 'mi', 'ss', 'frac', 'off']) AS p
  FROM price_files
),
lines0_parts AS (
  SELECT *,
         try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') AS _day,
         coalesce(CAST(nullif(p.hh, '') AS INTEGER), 0) AS _hh,
         coalesce(CAST(nullif(p.mi, '') AS INTEGER), 0) AS _mi,
         coalesce(CAST(nullif(p.ss, '') AS INTEGER), 0) AS _ss,
         CASE WHEN p.frac = '' THEN 0 ELSE CAST(rpad(substr(p.frac, 2, 6), 6, '0') AS BIGINT) END AS _us
  FROM lines0_raw
),
lines0 AS (
  SELECT file_name, line_no, _text, o, h, l, c, v,
         CASE WHEN p.y <> '' AND _day IS NOT NULL AND _hh <= 23 AND _mi <= 59 AND _ss <= 59
              THEN _day + to_microseconds(CAST(_hh * 3600 + _mi * 60 + _ss - (CASE WHEN p.off IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(p.off, 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_replace(p.off, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 3600 + CASE WHEN length(regexp_replace(p.off, '[^0-9]', '', 'g')) >= 4 THEN CAST(substr(regexp_replace(p.off, '[^0-9]', '', 'g'), 3, 2) AS INTEGER) * 60 ELSE 0 END) END) AS BIGINT) * 1000000 + _us)
         END AS ts
  FROM lines0_parts
),
lines AS (
  SELECT file_name, line_no, nullif(regexp_extract(file_name, '/data/raw/([^/]+)\.csv$', 1), '') AS symbol, _text AS time, ts, o, h, l, c, v FROM lines0
),
valid_lines AS (
  SELECT * FROM lines WHERE symbol IS NOT NULL AND ts IS NOT NULL
),
bars AS (
  SELECT symbol, ts, o, h, l, c, v, line_no FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY line_no DESC) AS _r FROM valid_lines
  ) WHERE _r = 1
),
sig_sums AS (
  SELECT symbol, ts, o, h, l, c, v,
         sum(CAST(c AS DECIMAL(22, 10))) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sum_s,
         count(c) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n_s,
         sum(CAST(c AS DECIMAL(22, 10))) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sum_l,
         count(c) OVER (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n_l
  FROM bars
),
sig_cmp AS (
  SELECT *,
         CASE WHEN n_s = 20 THEN CAST(sum_s AS DOUBLE) / 20 END AS sma_s,
         CASE WHEN n_l = 50 THEN CAST(sum_l AS DOUBLE) / 50 END AS sma_l,
         CASE WHEN n_s = 20 AND n_l = 50 THEN sign(sum_s * 50 - sum_l * 20) END AS cmp
  FROM sig_sums
),
sig_flags AS (
  SELECT *, lag(cmp) OVER (PARTITION BY symbol ORDER BY ts) AS prev_cmp FROM sig_cmp
),
sig AS (
  SELECT symbol, ts, o, h, l, c, v, sma_s, sma_l, cmp,
         coalesce(cmp > 0 AND prev_cmp <= 0, false) AS buy_signal,
         coalesce(cmp < 0 AND prev_cmp >= 0, false) AS sell_signal,
         CASE WHEN coalesce(cmp > 0 AND prev_cmp <= 0, false) THEN 'Buy'
              WHEN coalesce(cmp < 0 AND prev_cmp >= 0, false) THEN 'Sell' ELSE 'Hold' END AS direction
  FROM sig_flags
),
ev AS (SELECT symbol, ts, c, direction, lag(direction) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM sig WHERE direction <> 'Hold'),
turns AS (SELECT * FROM ev WHERE (direction = 'Buy' AND (prev IS NULL OR prev = 'Sell')) OR (direction = 'Sell' AND prev = 'Buy')),
paired AS (SELECT *, lead(ts) OVER (PARTITION BY symbol ORDER BY ts) AS exit_ts, lead(c) OVER (PARTITION BY symbol ORDER BY ts) AS exit_close FROM turns)
SELECT symbol, ts AS entry_ts, c AS entry_close, exit_ts, exit_close, exit_close / c - 1 AS ret FROM paired WHERE direction = 'Buy'
