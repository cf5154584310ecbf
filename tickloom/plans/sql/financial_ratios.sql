-- Ratios per company and quarter.
-- uses: quarter_figures
SELECT symbol, period, ttm_revenue, ttm_profit,
  if(listed_shares > 0, 1000 * ttm_profit / listed_shares, NULL) AS eps,
  if(listed_shares > 0, 1000 * equity / listed_shares, NULL) AS bvps,
  if(equity > 0, 100 * ttm_profit / equity, NULL) AS roe,
  if(total_assets > 0, 100 * ttm_profit / total_assets, NULL) AS roa,
  if(ttm_revenue > 0, 100 * ttm_profit / ttm_revenue, NULL) AS net_margin,
  if(ttm_revenue > 0, 100 * ttm_gross / ttm_revenue, NULL) AS gross_margin,
  if(equity > 0, liabilities / equity, NULL) AS debt_to_equity
FROM quarter_figures LEFT JOIN listing USING (symbol)
