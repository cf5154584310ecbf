-- Each standard item's quarters and annual figure per year.
-- uses: current_lines
WITH items(label, item) AS (
  VALUES ('net takings', 'revenue'), ('gross profit loss', 'gross_profit'),
    ('interest net', 'net_interest_income'), ('broking custody fees', 'brokerage_revenue'),
    ('premiums earned', 'premium_revenue'), ('profit after tax', 'net_profit'),
    ('all assets', 'total_assets'), ('debts due within months', 'liabilities'),
    ('debts due later', 'liabilities'), ('owners funds', 'equity'),
    ('cash from operations', 'operating_cash_flow')
), labelled AS (
  SELECT *, trim(regexp_replace(lower(item_en), '[^a-z]+', ' ', 'g')) AS label
  FROM current_lines WHERE regexp_full_match(period, '\d{4}(-Q[1-4])?')
)
SELECT symbol, report,
  coalesce(items.item, replace(nullif(label, ''), ' ', '_'), 'unlabelled') AS standard_id,
  period[:4]::INT AS year,
  sum(value) FILTER (period LIKE '%Q1') AS q1, sum(value) FILTER (period LIKE '%Q2') AS q2,
  sum(value) FILTER (period LIKE '%Q3') AS q3, sum(value) FILTER (period LIKE '%Q4') AS q4,
  sum(value) FILTER (length(period) = 4) AS annual
FROM labelled LEFT JOIN items USING (label)
GROUP BY ALL
