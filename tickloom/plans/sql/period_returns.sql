-- Monthly and yearly returns.
-- uses: priced_bars
SELECT symbol, period, date_trunc(period, time)::DATE AS period_start, count(*) AS sessions,
  product(coalesce(1 + r, 1)) - 1 AS compounded,
  arg_max(close, time) / arg_min(close, time) - 1 AS first_to_last
FROM priced_bars, (VALUES ('month'), ('year')) AS periods(period)
GROUP BY 1, 2, 3
