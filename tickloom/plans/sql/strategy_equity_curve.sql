-- The equity of the 20/50 strategy on each symbol and on all together.
-- uses: priced_bars, index_closes
WITH signals AS (
  SELECT symbol, time, r, n >= 50 AND
    50 * sum(close::DECIMAL(30, 6)) OVER (w ROWS 19 PRECEDING)
      > 20 * sum(close::DECIMAL(30, 6)) OVER (w ROWS 49 PRECEDING) AS signal
  FROM priced_bars WHERE symbol != 'MKTINDEX'
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), days AS (
  SELECT symbol, time,
    lag(signal::DOUBLE, 1, 0) OVER (PARTITION BY symbol ORDER BY time) AS exposure,
    coalesce(exposure * r, 0) AS daily_return
  FROM signals
), curves AS (
  SELECT *, 100000 * product(1 + daily_return) OVER w AS equity, min(time) OVER w AS start
  FROM (FROM days UNION ALL SELECT '*', time, avg(exposure), avg(daily_return) FROM days GROUP BY 2)
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
SELECT c.* EXCLUDE (start),
  equity / max(equity) OVER (PARTITION BY symbol ORDER BY c.time) - 1 AS drawdown,
  100000 * today.close / base.close AS benchmark
FROM curves c
ASOF LEFT JOIN index_closes today ON c.time >= today.time
ASOF LEFT JOIN index_closes base ON c.start >= base.time
