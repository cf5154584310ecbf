-- The 300 stocks with the greatest mean traded value over the last 50 days.
-- uses: listed_stocks
SELECT symbol, row_number() OVER (ORDER BY mean_value DESC, symbol)::INT AS rank,
  sessions, mean_value
FROM (
  SELECT symbol, count(*) AS sessions, avg(close::DECIMAL(18, 6) * volume) AS mean_value
  FROM bars JOIN listed_stocks USING (symbol)
  WHERE close > 0 AND volume >= 0 AND time > (SELECT max(time) - 50 FROM bars)
  GROUP BY symbol
)
QUALIFY rank <= 300
