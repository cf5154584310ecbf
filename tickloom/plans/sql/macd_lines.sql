-- The complete bars with MACD and its signal line.
-- uses: complete_bars
SELECT *, CASE WHEN macd IS NOT NULL AND count(macd) OVER w >= 9
  THEN list_reduce([x::DOUBLE FOR x IN list(macd) OVER w IF x IS NOT NULL],
    lambda s, x, i: s + (x - s) * if(i <= 9, 1 / i, 2 / 10)) END AS macd_signal
FROM (
  SELECT *,
    CASE WHEN close IS NOT NULL AND count(close) OVER w >= 12
      THEN list_reduce([x::DOUBLE FOR x IN list(close) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 12, 1 / i, 2 / 13)) END AS fast,
    CASE WHEN close IS NOT NULL AND count(close) OVER w >= 26
      THEN list_reduce([x::DOUBLE FOR x IN list(close) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 26, 1 / i, 2 / 27)) END AS slow,
    fast - slow AS macd
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
WINDOW w AS (PARTITION BY symbol ORDER BY time)
