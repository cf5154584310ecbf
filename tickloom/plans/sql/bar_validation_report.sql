-- Each symbol's faults.
SELECT symbol, count(*) AS row_count,
  sum(5 - list_count([open, high, low, close, volume]))::BIGINT AS null_values,
  count(*) FILTER (high < low) AS high_below_low,
  count(*) - count(*) FILTER (open <= high AND low <= close) AS invalid_ohlc,
  count(*) FILTER (volume < 0) AS negative_volume, count(*) FILTER (volume = 0) AS zero_volume,
  greatest(null_values, high_below_low, invalid_ohlc, negative_volume) = 0 AS passed,
  greatest(negative_volume, zero_volume) = 0 AS volume_ok
FROM bars
GROUP BY symbol
