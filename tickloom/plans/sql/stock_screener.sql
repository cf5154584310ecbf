-- The matches of the three standard screens.
-- uses: priced_bars, listed_stocks, quarter_figures
WITH measures AS (
  SELECT symbol, exchange, close, 100 * r AS change_pct,
    if(ttm_profit > 0, close * listed_shares / 1000 / ttm_profit, NULL) AS pe,
    if(equity > 0, 100 * ttm_profit / equity, NULL) AS roe
  FROM (FROM priced_bars QUALIFY time = max(time) OVER (PARTITION BY symbol))
  JOIN listed_stocks USING (symbol)
  LEFT JOIN (FROM quarter_figures QUALIFY q = max(q) OVER (PARTITION BY symbol)) USING (symbol)
)
SELECT screen, symbol, close, change_pct, pe, roe FROM (
  (SELECT 'value' AS screen, * FROM measures
    WHERE exchange = 'HOSE' AND round(roe, 6) BETWEEN 15 AND 100 AND round(pe, 6) BETWEEN 0 AND 10
    ORDER BY symbol LIMIT 2000)
  UNION ALL
  (SELECT 'pe_band', * FROM measures WHERE round(pe, 6) BETWEEN 15 AND 25
    ORDER BY symbol LIMIT 2000)
  UNION ALL
  (SELECT 'losers', * FROM measures WHERE round(change_pct, 6) < 0
    ORDER BY round(change_pct, 6), symbol LIMIT 10)
)
