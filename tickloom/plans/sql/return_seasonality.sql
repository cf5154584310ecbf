-- Box-plot figures of monthly returns by sector and month of the year.
-- uses: listed_stocks
WITH months AS (
  SELECT symbol, sector, date_trunc('month', time) AS start, arg_max(close, time) AS last_close
  FROM bars JOIN listed_stocks USING (symbol) WHERE close > 0 GROUP BY 1, 2, 3
), pooled AS (
  SELECT m.sector, month(m.start)::INT AS month, m.last_close / p.last_close - 1 AS r,
    quantile_cont(r, [0.25, 0.5, 0.75]) OVER (PARTITION BY m.sector, month(m.start)) AS q
  FROM months m JOIN months p ON p.symbol = m.symbol AND p.start + INTERVAL 1 MONTH = m.start
)
SELECT sector, month, count(*) AS observations,
  count(*) FILTER (greatest(q[1] - r, r - q[3]) > 1.5 * (q[3] - q[1]) + 1e-9) AS outliers,
  min(r) AS min_return, q[1] AS q1, q[2] AS median, q[3] AS q3, max(r) AS max_return
FROM pooled
GROUP BY sector, month, q
