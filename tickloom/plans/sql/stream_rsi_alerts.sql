-- The minutes in which the RSI enters a zone.
-- uses: minute_averages
SELECT symbol, minute_start,
  CASE WHEN rsi < 30 - 1e-9 THEN 'OVERSOLD' WHEN rsi > 70 + 1e-9 THEN 'OVERBOUGHT' END AS alert,
  close, rsi
FROM minute_averages
QUALIFY alert != coalesce(lag(alert) OVER (PARTITION BY symbol ORDER BY minute_start), '')
