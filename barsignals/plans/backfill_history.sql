-- backfill_history: DuckDB statement of the same result, over the landed tables as views.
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
),
typed AS (
  SELECT symbol, seq, ts, CASE WHEN regexp_full_match(trim(open), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(open) AS DOUBLE) END AS o, CASE WHEN regexp_full_match(trim(high), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(high) AS DOUBLE) END AS h, CASE WHEN regexp_full_match(trim(low), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(low) AS DOUBLE) END AS l, CASE WHEN regexp_full_match(trim(close), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS c, CASE WHEN regexp_full_match(trim(volume), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS v FROM vd
),
complete AS (SELECT * FROM typed WHERE ts IS NOT NULL AND c IS NOT NULL),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY seq) AS _r FROM complete) WHERE _r = 1
    AND symbol IN (SELECT symbol FROM universe)
)
SELECT symbol, ts, o, h, l, c, v FROM firsts
