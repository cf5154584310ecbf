-- The symbols that market breadth counts.
SELECT symbol
FROM listing
WHERE upper(exchange) = 'HOSE' AND lower(type) = 'stock' AND regexp_full_match(symbol, '\pL{3}')
