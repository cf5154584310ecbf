-- Descriptive statistics per symbol and value column.
SELECT symbol, column_name, count(v) AS value_count, avg(v) AS mean_value, min(v) AS min_value,
  max(v) AS max_value, avg((v IS NULL)::INT) AS null_share
FROM (
  SELECT symbol, unnest(['open', 'high', 'low', 'close', 'volume']) AS column_name,
    unnest([open, high, low, close, volume]) AS v
  FROM bars
)
GROUP BY 1, 2
