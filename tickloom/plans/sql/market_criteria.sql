-- The full screener, but for its strength and trend, from each stock's last row in other queries.
-- uses: screen_features, ema_family, adx_directional, momentum_rates
-- uses: daily_valuation, financial_ratios, statement_growth
WITH activity AS (
  SELECT symbol, 100 * (close / lag(close) OVER w - 1) AS change_pct,
    if(row_number() OVER w >= 30, avg(volume) OVER (w ROWS 29 PRECEDING), NULL) AS avg_volume
  FROM bars WHERE close > 0 AND volume IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
  QUALIFY lead(time) OVER w IS NULL
), growth AS (
  SELECT symbol, period, max(yoy_pct) FILTER (item_id = 'net_profit') AS profit_growth,
    max(yoy_pct) FILTER (item_id = 'revenue') AS revenue_growth
  FROM statement_growth GROUP BY ALL
)
SELECT symbol, f.time, upper(trim(exchange, ' ')) AS exchange, sector, market_cap, close,
  change_pct, adtv, avg_volume, volume_breakout, return_3m, vs_index, fluctuation, rs, rsi,
  price_ema20, ema20_ema50, ema50_ema200, f.macd, macd_hist, adx,
  CASE sign(round(ao, 6)) WHEN 1 THEN 'ABOVE_ZERO' WHEN -1 THEN 'BELOW_ZERO' END AS ao_trend,
  pe, pb, roe, profit_growth, revenue_growth, net_margin, gross_margin,
  (round(rsi, 6) BETWEEN 30 AND 70 AND round(avg_volume, 6) BETWEEN 100000 AND 2000000
    AND round(roe, 6) BETWEEN 15 AND 50 AND round(market_cap, 6) >= 500000) IS TRUE AS matched
FROM screen_features f JOIN listing USING (symbol) JOIN activity USING (symbol)
LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM ema_family ORDER BY time DESC) USING (symbol)
LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM adx_directional ORDER BY time DESC) USING (symbol)
LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM momentum_rates ORDER BY time DESC) USING (symbol)
LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM daily_valuation ORDER BY time DESC) USING (symbol)
LEFT JOIN (
  FROM (SELECT DISTINCT ON (symbol) * FROM financial_ratios ORDER BY period DESC)
  LEFT JOIN growth USING (symbol, period)
) USING (symbol)
