-- Each company's last four quarters with the items of its sector.
-- uses: quarter_figures
SELECT symbol, period,
  if(com_type IN ('banking', 'securities', 'insurance'), com_type, 'generic') AS scorecard, revenue,
  if(scorecard = 'generic', gross_profit, NULL) AS gross_profit,
  if(scorecard = 'banking', net_interest_income, NULL) AS net_interest_income,
  if(scorecard = 'securities', brokerage_revenue, NULL) AS brokerage_revenue,
  if(scorecard = 'insurance', premium_revenue, NULL) AS premium_revenue,
  net_profit, total_assets, liabilities, equity, operating_cash_flow
FROM quarter_figures LEFT JOIN listing USING (symbol)
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY q DESC) <= 4
