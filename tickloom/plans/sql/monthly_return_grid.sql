-- Compounded monthly returns with one row per symbol and year.
-- uses: period_returns
PIVOT (
  SELECT symbol, year(period_start)::INT AS year, lower(strftime(period_start, '%b')) AS month,
    compounded
  FROM period_returns WHERE period = 'month'
)
ON month IN ('jan', 'feb', 'mar', 'apr', 'may', 'jun', 'jul', 'aug', 'sep', 'oct', 'nov', 'dec')
USING sum(compounded)
