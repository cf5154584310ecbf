-- Rolling volatility, Sharpe ratio and excess return.
-- uses: priced_bars
SELECT symbol, time,
  if(count(r) OVER w30 = 30, stddev_samp(r) OVER w30, NULL) * sqrt(252) AS volatility,
  CASE WHEN n > 252 AND stddev_samp(r) OVER w252 >= 1e-9
    THEN avg(r) OVER w252 / stddev_samp(r) OVER w252 * sqrt(252) END AS sharpe,
  close / lag(close, 252) OVER w - level / lag(level, 252) OVER w AS excess_return
FROM priced_bars
LEFT JOIN (SELECT time, close AS level FROM priced_bars WHERE symbol = 'MKTINDEX') USING (time)
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w30 AS (w ROWS 29 PRECEDING), w252 AS (w ROWS 251 PRECEDING)
