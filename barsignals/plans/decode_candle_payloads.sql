-- decode_candle_payloads: DuckDB statement of the same result, over the landed tables as views.
WITH resp AS (SELECT DISTINCT ON (response_id) * FROM candle_responses),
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
)
SELECT response_id, symbol, batch_id, pos, ts, o, h, l, c, v FROM decoded
