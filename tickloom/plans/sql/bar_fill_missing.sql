-- Bars with missing values carried forward, and with the mean for a missing close.
SELECT symbol, time,
  last_value(COLUMNS(['open', 'high', 'low', 'close', 'volume']) IGNORE NULLS)
    OVER (PARTITION BY symbol ORDER BY time),
  coalesce(close, avg(close) OVER (PARTITION BY symbol)) AS close_or_mean,
  open + high + low + close + volume IS NOT NULL AS complete
FROM bars
