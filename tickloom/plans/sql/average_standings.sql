-- For each bar and length: whether its average exists, and whether it closes above it.
SELECT symbol, time, ma_length,
  count(close) OVER w = ma_length AS has_average,
  has_average AND close::DECIMAL(18, 6) * ma_length > sum(close::DECIMAL(18, 6)) OVER w AS is_above
FROM bars, (VALUES (10), (20), (50), (200)) AS lengths(ma_length)
WINDOW w AS (PARTITION BY symbol, ma_length ORDER BY time ROWS ma_length - 1 PRECEDING)
