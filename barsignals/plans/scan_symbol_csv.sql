-- scan_symbol_csv: DuckDB statement of the same result, over the landed tables as views.
WITH w0_raw AS (
  SELECT file_name, line_no, time AS _text, o, h, l, c, v,
         regexp_extract(trim(time), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:([ T])(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$', ['y', 'mo', 'd', 'sep', 'hh', 'mi', 'ss', 'frac', 'off']) AS p
  FROM price_files
),
w0_parts AS (
  SELECT *,
         try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') AS _day,
         coalesce(CAST(nullif(p.hh, '') AS INTEGER), 0) AS _hh,
         coalesce(CAST(nullif(p.mi, '') AS INTEGER), 0) AS _mi,
         coalesce(CAST(nullif(p.ss, '') AS INTEGER), 0) AS _ss,
         CASE WHEN p.frac = '' THEN 0 ELSE CAST(rpad(substr(p.frac, 2, 6), 6, '0') AS BIGINT) END AS _us
  FROM w0_raw
),
w0 AS (
  SELECT file_name, line_no, _text, o, h, l, c, v,
         CASE WHEN p.y <> '' AND _day IS NOT NULL AND _hh <= 23 AND _mi <= 59 AND _ss <= 59
              THEN _day + to_microseconds(CAST(_hh * 3600 + _mi * 60 + _ss - (0) AS BIGINT) * 1000000 + _us)
         END AS ts
  FROM w0_parts
),
listed AS (SELECT DISTINCT symbol FROM universe)
SELECT nullif(regexp_extract(file_name, '/data/raw/([^/]+)\.csv$', 1), '') AS symbol, line_no, ts, o, h, l, c, v FROM w0
WHERE ts IS NOT NULL AND nullif(regexp_extract(file_name, '/data/raw/([^/]+)\.csv$', 1), '') IN (SELECT symbol FROM listed)
