-- Each year's best pair on January to August, with its return on the remaining months.
-- uses: pair_positions
SELECT symbol, year(time)::INT AS year, short_length, long_length,
  100 * (product(coalesce(1 + held * r, 1)) FILTER (month(time) <= 8) - 1) AS train_return,
  100 * (product(coalesce(1 + held * r, 1)) FILTER (month(time) > 8) - 1) AS test_return
FROM pair_positions
GROUP BY 1, 2, 3, 4
HAVING train_return + test_return IS NOT NULL
QUALIFY 1 = row_number()
  OVER (PARTITION BY symbol, year ORDER BY round(train_return, 6) DESC, short_length, long_length)
