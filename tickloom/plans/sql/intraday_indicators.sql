-- Five-minute closes with the session's running VWAP and RSI.
-- uses: resample_ticks
WITH moves AS (
  SELECT *, close - lag(close) OVER w AS move,
    (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS trading_date
  FROM (SELECT *, bar_start AS time FROM resample_ticks WHERE bar_interval = '5m')
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), smoothed AS (
  SELECT *,
    CASE WHEN (abs(move) + move) / 2 IS NOT NULL AND count((abs(move) + move) / 2) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list((abs(move) + move) / 2) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS gain,
    CASE WHEN abs(move) IS NOT NULL AND count(abs(move)) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(abs(move)) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS travel
  FROM moves
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
SELECT symbol, time, close,
  sum((high + low + close) / 3 * volume) OVER today / sum(volume) OVER today AS vwap,
  100 * gain / nullif(travel, 0) AS rsi
FROM smoothed
WINDOW today AS (PARTITION BY symbol, trading_date ORDER BY time)
