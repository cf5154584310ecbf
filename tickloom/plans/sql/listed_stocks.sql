-- The listing's stocks, with the labels that reports group them by.
SELECT symbol, listed_shares, coalesce(sector, 'unknown') AS sector,
  coalesce(upper(trim(exchange, ' ')), 'unknown') AS exchange
FROM listing
WHERE lower(type) = 'stock'
