-- parse_ts_multi: DuckDB statement of the same result, over the landed tables as views.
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
)
SELECT file_name, line_no, _text AS time, ts FROM w
