-- coerce_numeric: DuckDB statement of the same result, over the landed tables as views.
SELECT symbol, seq, CASE WHEN regexp_full_match(trim(open), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(open) AS DOUBLE) END AS o, CASE WHEN regexp_full_match(trim(high), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(high) AS DOUBLE) END AS h, CASE WHEN regexp_full_match(trim(low), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(low) AS DOUBLE) END AS l, CASE WHEN regexp_full_match(trim(close), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(close) AS DOUBLE) END AS c,
       CASE WHEN regexp_full_match(trim(adj_close), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(adj_close) AS DOUBLE) END AS adj_close, CASE WHEN regexp_full_match(trim(volume), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(volume) AS DOUBLE) END AS v FROM vendor_history
