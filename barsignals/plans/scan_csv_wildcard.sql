-- scan_csv_wildcard: DuckDB statement of the same result, over the landed tables as views.
SELECT file_name, line_no, nullif(regexp_extract(file_name, '/data/raw/([^/]+)\.csv$', 1), '') AS symbol, time, o, h, l, c, v FROM price_files
