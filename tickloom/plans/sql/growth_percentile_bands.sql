-- Percentiles of growth since the first close, by step.
-- uses: priced_bars
SELECT (n - 1)::INT AS step, count(*) AS paths, quantile_cont(v, 0.05) AS p5,
  quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
  quantile_cont(v, 0.95) AS p95
FROM (
  SELECT n, close / first_value(close) OVER (PARTITION BY symbol ORDER BY time) AS v
  FROM priced_bars
)
GROUP BY n
