-- bar_corrections: DuckDB statement of the same result, over the landed tables as views.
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
resp AS (SELECT DISTINCT ON (response_id) * FROM candle_responses),
parsed AS (
  SELECT *, CASE WHEN json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS is_obj FROM resp
),
shaped AS (
  SELECT *,
    CASE WHEN is_obj THEN json_extract_string(payload, '$.s') END AS s,
    CASE WHEN is_obj AND json_type(payload, '$.t') = 'ARRAY' THEN json_array_length(payload, '$.t') END AS nt,
    CASE WHEN is_obj THEN [json_type(payload, '$.' || k) = 'ARRAY' AND json_array_length(payload, '$.' || k) IS NOT NULL FOR k IN ['o','h','l','c','v']] END AS present,
    CASE WHEN is_obj THEN [coalesce(json_array_length(payload, '$.' || k), -1) FOR k IN ['o','h','l','c','v']] END AS lens
  FROM parsed
),
classified AS (
  SELECT *,
    CASE WHEN error IS NOT NULL THEN 'fetch_error'
         WHEN payload IS NULL THEN NULL
         WHEN NOT is_obj THEN 'bad_json'
         WHEN s = 'ok' AND nt > 0 AND NOT list_bool_and(present) THEN 'missing_array'
         WHEN s = 'ok' AND nt > 0 AND list_max(lens) <> nt OR s = 'ok' AND nt > 0 AND list_min(lens) <> nt THEN 'ragged'
    END AS reason
  FROM shaped
),
good AS (SELECT * FROM classified WHERE reason IS NULL AND is_obj AND s = 'ok' AND nt > 0),
pos AS (
  SELECT g.*, CAST(i AS INTEGER) AS pos FROM good g, range(CAST(g.nt AS BIGINT)) AS r(i)
),
decoded AS (
  SELECT response_id, symbol, batch_id, from_epoch, to_epoch, pos,
    make_timestamp(CAST(json_extract(payload, '$.t[' || pos || ']') AS BIGINT) * 1000000) AS ts,
    CAST(json_extract(payload, '$.o[' || pos || ']') AS DOUBLE) AS o,
    CAST(json_extract(payload, '$.h[' || pos || ']') AS DOUBLE) AS h,
    CAST(json_extract(payload, '$.l[' || pos || ']') AS DOUBLE) AS l,
    CAST(json_extract(payload, '$.c[' || pos || ']') AS DOUBLE) AS c,
    CAST(json_extract(payload, '$.v[' || pos || ']') AS DOUBLE) AS v
  FROM pos
),
listed AS (SELECT DISTINCT symbol FROM universe),
incoming AS (
  SELECT symbol, ts, o, h, l, c, v, batch_id, response_id, pos FROM decoded
  WHERE c IS NOT NULL AND ts IS NOT NULL AND symbol IN (SELECT symbol FROM listed)
),
touched AS (SELECT DISTINCT symbol FROM incoming),
lines_l AS (SELECT * FROM valid_lines WHERE symbol IN (SELECT symbol FROM listed)),
candidates AS (
  SELECT symbol, ts, o, h, l, c, v, 1 AS prio, batch_id, response_id, pos AS seq FROM incoming
  UNION ALL
  SELECT symbol, ts, o, h, l, c, v, 0, 0, 0, line_no FROM lines_l WHERE symbol IN (SELECT symbol FROM touched)
),
merged AS (
  SELECT symbol, ts, o, h, l, c, v FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY prio DESC, batch_id DESC, response_id DESC, seq DESC) AS _r FROM candidates
  ) WHERE _r = 1
),
after AS (
  SELECT * FROM merged
  UNION ALL
  SELECT symbol, ts, o, h, l, c, v FROM lines_l WHERE symbol NOT IN (SELECT symbol FROM touched)
),
winners AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, ts ORDER BY batch_id DESC, response_id DESC, pos DESC) AS _r FROM incoming
  ) WHERE _r = 1
)
SELECT w.symbol, w.ts, b.c AS old_close, w.c AS new_close, w.batch_id, w.response_id
FROM winners w JOIN bars b ON b.symbol = w.symbol AND b.ts = w.ts
WHERE b.c IS DISTINCT FROM w.c
