-- to_utc: DuckDB statement of the same result, over the landed tables as views.
WITH vu_raw AS (
  SELECT symbol, seq, date AS _text, date,
         regexp_extract(trim(date), '^(\d{4})-(\d{1,2})-(\d{1,2})(?:([ T])(\d{1,2}):(\d{1,2}):(\d{1,2})(\.\d+)?(Z|[+-]\d{2}:\d{2})?)?$', ['y', 'mo', 'd', 'sep', 'hh', 'mi', 'ss', 'frac', 'off']) AS p
  FROM vendor_history
),
vu_parts AS (
  SELECT *,
         try_strptime(p.y || '-' || p.mo || '-' || p.d, '%Y-%m-%d') AS _day,
         coalesce(CAST(nullif(p.hh, '') AS INTEGER), 0) AS _hh,
         coalesce(CAST(nullif(p.mi, '') AS INTEGER), 0) AS _mi,
         coalesce(CAST(nullif(p.ss, '') AS INTEGER), 0) AS _ss,
         CASE WHEN p.frac = '' THEN 0 ELSE CAST(rpad(substr(p.frac, 2, 6), 6, '0') AS BIGINT) END AS _us
  FROM vu_raw
),
vu AS (
  SELECT symbol, seq, _text, date,
         CASE WHEN p.y <> '' AND _day IS NOT NULL AND _hh <= 23 AND _mi <= 59 AND _ss <= 59
              THEN _day + to_microseconds(CAST(_hh * 3600 + _mi * 60 + _ss - (CASE WHEN p.off IN ('', 'Z') THEN 0 ELSE (CASE WHEN substr(p.off, 1, 1) = '-' THEN -1 ELSE 1 END) * (CAST(substr(regexp_replace(p.off, '[^0-9]', '', 'g'), 1, 2) AS INTEGER) * 3600 + CASE WHEN length(regexp_replace(p.off, '[^0-9]', '', 'g')) >= 4 THEN CAST(substr(regexp_replace(p.off, '[^0-9]', '', 'g'), 3, 2) AS INTEGER) * 60 ELSE 0 END) END) AS BIGINT) * 1000000 + _us)
         END AS ts
  FROM vu_parts
)
SELECT symbol, seq, date, ts FROM vu
