-- The bars with a positive close, numbered per symbol, with their return.
SELECT *, row_number() OVER w AS n, lag(close) OVER w AS prev, close / prev - 1 AS r
FROM bars
WHERE close > 0
WINDOW w AS (PARTITION BY symbol ORDER BY time)
