-- Each trade with a positive price and volume once, with its time on the exchange's clock.
SELECT DISTINCT *, make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR AS local_time,
  local_time::DATE AS trading_date
FROM ticks
WHERE price > 0 AND volume > 0
