-- The first ten instruments that mention gold.
SELECT symbol, organ_name, en_organ_name, exchange, type
FROM listing
WHERE contains(lower(concat_ws(' ', symbol, organ_name, en_organ_name)), 'gold')
ORDER BY symbol
LIMIT 10
