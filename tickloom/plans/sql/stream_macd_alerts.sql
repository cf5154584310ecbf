-- The minutes in which the MACD crosses its signal line.
-- uses: minute_averages
SELECT symbol, minute_start,
  CASE WHEN macd > macd_signal + 1e-9 THEN 'BUY' WHEN macd < macd_signal - 1e-9 THEN 'SELL' END
    AS alert,
  close, macd, macd_signal
FROM minute_averages
QUALIFY alert != lag(alert) OVER (PARTITION BY symbol ORDER BY minute_start)
