-- Each holder's latest reported stake in each symbol.
SELECT *
FROM holdings
QUALIFY row_number() OVER (PARTITION BY holder, symbol ORDER BY update_at DESC, seq DESC) = 1
