-- extract_history: DuckDB statement of the same result, over the landed tables as views.
WITH vd_raw AS (
  SELECT symbol, seq, date AS _text, date, open, high, low, close, volume,
         regexp_extract(trim(date), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:([ T])(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$', ['y', 'mo', 'd', 'sep', 'hh', 'mi', 'ss', 'frac', 'off']) AS p
  FROM vendor_history
),
vd_parts AS (
  SELECT *,
         try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') AS _day,
         coalesce(CAST(nullif(p.hh, '') AS INTEGER), 0) AS _hh,
         coalesce(CAST(nullif(p.mi, '') AS INTEGER), 0) AS _mi,
         coalesce(CAST(nullif(p.ss, '') AS INTEGER), 0) AS _ss,
         CASE WHEN p.frac = '' THEN 0 ELSE CAST(rpad(substr(p.frac, 2, 6), 6, '0') AS BIGINT) END AS _us
  FROM vd_raw
),
vd AS (
  SELECT symbol, seq, _text, date, open, high, low, close, volume,
         CASE WHEN p.y <> '' AND _day IS NOT NULL AND _hh <= 23 AND _mi <= 59 AND _ss <= 59
              THEN _day + to_microseconds(CAST(_hh * 3600 + _mi * 60 + _ss - (0) AS BIGINT) * 1000000 + _us)
         END AS ts
  FROM vd_parts
)
SELECT symbol, seq, ts AS time, open AS o, high AS h, low AS l, close AS c, volume AS v FROM vd
WHERE ts >= TIMESTAMP '2024-01-01' AND ts < TIMESTAMP '2025-01-01'
