-- The bars that have all five values, numbered per symbol, with the previous close and true range.
SELECT *, row_number() OVER w AS n, lag(close) OVER w AS prev,
  CASE WHEN prev IS NOT NULL THEN greatest(high - low, abs(high - prev), abs(low - prev)) END AS tr
FROM bars
WHERE open + high + low + close + volume IS NOT NULL
WINDOW w AS (PARTITION BY symbol ORDER BY time)
