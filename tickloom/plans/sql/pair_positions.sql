-- For each bar and pair of averages, its signal and that of the bar before.
-- uses: priced_bars
SELECT *, lag(signal) OVER (PARTITION BY symbol, short_length, long_length ORDER BY time) AS held
FROM (
  SELECT symbol, time, r, short_length, long_length, close::DECIMAL(18, 6) AS price,
    (n >= long_length AND sum(price) OVER (w ROWS short_length - 1 PRECEDING) * long_length
      > sum(price) OVER (w ROWS long_length - 1 PRECEDING) * short_length)::INT AS signal
  FROM priced_bars, unnest([5, 10, 15, 20, 25]) AS shorts(short_length),
    unnest([50, 100, 150, 200]) AS longs(long_length)
  WINDOW w AS (PARTITION BY symbol, short_length, long_length ORDER BY time)
)
