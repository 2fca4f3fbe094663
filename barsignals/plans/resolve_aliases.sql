-- resolve_aliases: DuckDB statement of the same result, over the landed tables as views.
SELECT u.list_pos, u.symbol, coalesce(a.provider_symbol, u.symbol) AS provider_symbol
FROM universe u LEFT JOIN symbol_aliases a ON a.symbol = u.symbol
