-- The pairs of averages ranked per symbol.
-- uses: pair_positions
SELECT symbol, short_length, long_length,
  row_number() OVER (
    PARTITION BY symbol ORDER BY round(total_return, 6) DESC, short_length, long_length
  )::INT AS rank,
  crossovers, total_return, if(crossovers = 0, 0, total_return / crossovers) AS return_per_trade
FROM (
  SELECT symbol, short_length, long_length, count(*) FILTER (held != signal) AS crossovers,
    100 * (product(coalesce(1 + held * r, 1)) - 1) AS total_return
  FROM pair_positions GROUP BY 1, 2, 3
)
