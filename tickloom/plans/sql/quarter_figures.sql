-- Each company's items per quarter, and their sums over that quarter and the three before.
-- uses: current_lines
WITH quarters AS (
  SELECT symbol, period, 4 * period[:4]::INT + period[7]::INT AS q, max(public_date) AS public_date,
    sum(value) FILTER (item_id = 'revenue') AS revenue,
    sum(value) FILTER (item_id = 'gross_profit') AS gross_profit,
    sum(value) FILTER (item_id = 'net_interest_income') AS net_interest_income,
    sum(value) FILTER (item_id = 'brokerage_revenue') AS brokerage_revenue,
    sum(value) FILTER (item_id = 'premium_revenue') AS premium_revenue,
    sum(value) FILTER (item_id = 'net_profit') AS net_profit,
    sum(value) FILTER (item_id = 'total_assets') AS total_assets,
    sum(value) FILTER (item_id = 'liabilities') AS liabilities,
    sum(value) FILTER (item_id = 'equity') AS equity,
    sum(value) FILTER (item_id = 'operating_cash_flow') AS operating_cash_flow
  FROM current_lines WHERE regexp_full_match(period, '\d{4}-Q[1-4]') GROUP BY 1, 2
)
SELECT a.*, a.revenue + b.revenue + c.revenue + d.revenue AS ttm_revenue,
  a.gross_profit + b.gross_profit + c.gross_profit + d.gross_profit AS ttm_gross,
  a.net_profit + b.net_profit + c.net_profit + d.net_profit AS ttm_profit
FROM quarters a
LEFT JOIN quarters b ON b.symbol = a.symbol AND b.q = a.q - 1
LEFT JOIN quarters c ON c.symbol = a.symbol AND c.q = a.q - 2
LEFT JOIN quarters d ON d.symbol = a.symbol AND d.q = a.q - 3
