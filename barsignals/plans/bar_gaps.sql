-- bar_gaps: DuckDB statement of the same result, over the landed tables as views.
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
cal AS (
  SELECT symbol, CASE WHEN bool_or(dayofweek(ts) IN (0, 6)) THEN 'daily' ELSE 'weekday' END AS calendar FROM bars GROUP BY symbol
),
paired AS (SELECT symbol, lag(ts) OVER (PARTITION BY symbol ORDER BY ts) AS prev_ts, ts FROM bars)
SELECT p.symbol, c.calendar, p.prev_ts, p.ts, CAST(date_diff('day', CAST(p.prev_ts AS DATE), CAST(p.ts AS DATE)) AS INTEGER) AS gap_days
FROM paired p JOIN cal c USING (symbol)
WHERE p.prev_ts IS NOT NULL
  AND date_diff('day', CAST(p.prev_ts AS DATE), CAST(p.ts AS DATE)) > CASE WHEN c.calendar = 'daily' THEN 1 ELSE 4 END
