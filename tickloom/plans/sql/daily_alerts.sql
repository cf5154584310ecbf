-- The alerts on each symbol's last bar.
-- uses: rsi_line, macd_lines, supertrend
WITH latest AS (
  SELECT symbol, time, rsi, macd, lower_band,
    macd > macd_signal + 1e-9 AND lag(macd < macd_signal - 1e-9) OVER w AS crossed,
    direction - lag(direction) OVER w = 2 AS reversed
  FROM rsi_line JOIN macd_lines USING (symbol, time) JOIN supertrend USING (symbol, time)
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
  QUALIFY lead(time) OVER w IS NULL
)
SELECT symbol, time, 'OVERSOLD' AS alert, rsi AS value FROM latest WHERE rsi < 30 - 1e-9
UNION ALL
SELECT symbol, time, 'BUY', macd FROM latest WHERE crossed
UNION ALL
SELECT symbol, time, 'REVERSAL', lower_band FROM latest WHERE reversed
