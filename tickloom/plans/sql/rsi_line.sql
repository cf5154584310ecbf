-- The complete bars with RSI.
-- uses: complete_bars
SELECT *,
  CASE WHEN up IS NOT NULL AND count(up) OVER w >= 14
    THEN list_reduce([x::DOUBLE FOR x IN list(up) OVER w IF x IS NOT NULL],
      lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS gain,
  CASE WHEN down IS NOT NULL AND count(down) OVER w >= 14
    THEN list_reduce([x::DOUBLE FOR x IN list(down) OVER w IF x IS NOT NULL],
      lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS loss,
  100 * gain / nullif(gain + loss, 0) AS rsi
FROM (
  SELECT *, if(close < prev, 0, close - prev) AS up, if(close > prev, 0, prev - close) AS down
  FROM complete_bars
)
WINDOW w AS (PARTITION BY symbol ORDER BY time)
