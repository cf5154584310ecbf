-- Trading statistics per session and market phase.
-- uses: valid_trades
SELECT symbol, trading_date, phase, arg_min(price, (time, id)) AS open, max(price) AS high,
  min(price) AS low, arg_max(price, (time, id)) AS close, count(*) AS trades,
  sum(volume)::BIGINT AS volume, count(*) FILTER (volume < 100) AS odd_lot_trades,
  sum(price * volume) AS traded_value, traded_value / sum(volume) AS vwap, avg(volume) AS mean_size,
  sum(if(lower(match_type) = 'buy', volume, 0)) / sum(volume) AS buy_share
FROM (
  SELECT *, unnest(['all', CASE
    WHEN isodow(trading_date) > 5 THEN 'closed'
    WHEN local_time::TIME < '09:00:00' THEN 'preparing'
    WHEN local_time::TIME < '11:30:00' THEN 'morning'
    WHEN local_time::TIME < '13:00:00' THEN 'lunch'
    WHEN local_time::TIME < '15:00:00' THEN 'afternoon'
    ELSE 'settling'
  END]) AS phase
  FROM valid_trades
)
GROUP BY 1, 2, 3
