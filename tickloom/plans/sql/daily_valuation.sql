-- Each bar valued by the greatest quarter that was public on its date.
-- uses: quarter_figures
SELECT b.symbol, time, period, close * listed_shares / 1000 AS market_cap,
  if(ttm_profit > 0, market_cap / ttm_profit, NULL) AS pe,
  if(equity > 0, market_cap / equity, NULL) AS pb
FROM bars b JOIN listing USING (symbol)
LEFT JOIN quarter_figures f ON f.symbol = b.symbol AND public_date <= time
WHERE close > 0 AND listed_shares > 0
QUALIFY row_number() OVER (PARTITION BY b.symbol, time ORDER BY q DESC) = 1
