-- signal_view: DuckDB statement of the same result, over the landed tables as views.
WITH w_raw AS (
  SELECT file_name, line_no, time AS _text, o, h, l, c, v,
         regexp_extract(trim(time), '^(\d{4})-(\d{1,2})-(\d{1,2})(?: (\d{1,2}):(\d{1,2}):(\d{1,2}))?$', ['y', 'mo', 'd', 'hh', 'mi', 'ss']) AS p
  FROM price_files
),
w_parts AS (
  SELECT *,
         try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') AS _day,
         coalesce(CAST(nullif(p.hh, '') AS INTEGER), 0) AS _hh,
         coalesce(CAST(nullif(p.mi, '') AS INTEGER), 0) AS _mi,
         coalesce(CAST(nullif(p.ss, '') AS INTEGER), 0) AS _ss
  FROM w_raw
),
w AS (
  SELECT file_name, line_no, _text, o, h, l, c, v,
         CASE WHEN p.y <> '' AND _day IS NOT NULL AND _hh <= 23 AND _mi <= 59 AND _ss <= 59
              THEN _day + to_microseconds(CAST(_hh * 3600 + _mi * 60 + _ss AS BIGINT) * 1000000)
         END AS ts
  FROM w_parts
),
rows AS (SELECT nullif(regexp_extract(file_name, '/data/raw/([^/]+)\.csv$', 1), '') AS symbol, ts, o, h, l, c, v, file_name, line_no FROM w WHERE ts IS NOT NULL),
psig_sums AS (
  SELECT *,
         sum(CAST(c AS DECIMAL(22, 10))) OVER (PARTITION BY symbol ORDER BY ts, file_name, line_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sum_s,
         count(c) OVER (PARTITION BY symbol ORDER BY ts, file_name, line_no ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS n_s,
         sum(CAST(c AS DECIMAL(22, 10))) OVER (PARTITION BY symbol ORDER BY ts, file_name, line_no ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS sum_l,
         count(c) OVER (PARTITION BY symbol ORDER BY ts, file_name, line_no ROWS BETWEEN 49 PRECEDING AND CURRENT ROW) AS n_l
  FROM rows
),
psig_cmp AS (
  SELECT *,
         CASE WHEN n_s > 0 THEN CAST(sum_s AS DOUBLE) / n_s END AS sma_s,
         CASE WHEN n_l > 0 THEN CAST(sum_l AS DOUBLE) / n_l END AS sma_l,
         CASE WHEN n_s > 0 AND n_l > 0 THEN sign(sum_s * n_l - sum_l * n_s) END AS cmp
  FROM psig_sums
),
psig AS (
  SELECT *,
         (cmp > 0) AND (lag(cmp) OVER (PARTITION BY symbol ORDER BY ts, file_name, line_no) <= 0) AS buy_signal,
         (cmp < 0) AND (lag(cmp) OVER (PARTITION BY symbol ORDER BY ts, file_name, line_no) >= 0) AS sell_signal
  FROM psig_cmp
)
SELECT symbol, ts, o, h, l, c, v, sma_s, sma_l, buy_signal, sell_signal FROM psig
