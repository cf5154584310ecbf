-- Each session's prices and volume.
-- uses: valid_trades
SELECT symbol, trading_date, max(time) AS last_time, first(price ORDER BY time, id) AS open_price,
  max(price) AS high_price, min(price) AS low_price, last(price ORDER BY time, id) AS last_price,
  sum(price * volume) / sum(volume) AS average_price, sum(volume)::BIGINT AS total_volume,
  count(*) AS trades
FROM valid_trades
GROUP BY 1, 2
