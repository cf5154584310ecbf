-- Mean-reversion signals.
-- uses: rsi_line
SELECT symbol, time, close, mean - 2 * sigma AS bb_lower, mean AS bb_mid, rsi,
  coalesce(close <= bb_lower + 1e-9 AND rsi < 30 - 1e-9, false) AS buy,
  coalesce(close >= bb_mid - 1e-9 OR rsi > 70 + 1e-9, false) AS sell
FROM (
  SELECT *, if(count(close) OVER w20 = 20, avg(close) OVER w20, NULL) AS mean,
    stddev_pop(close) OVER w20 AS sigma
  FROM rsi_line
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w20 AS (w ROWS 19 PRECEDING)
)
