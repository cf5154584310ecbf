-- Volume in ten price bands per symbol.
-- uses: complete_bars
SELECT symbol, bin, lo + bin * (hi - lo) / 10 AS price_from,
  lo + (bin + 1) * (hi - lo) / 10 AS price_to,
  sum(if(close > prev, volume, 0))::BIGINT AS up_volume,
  sum(if(close < prev, volume, 0))::BIGINT AS down_volume, sum(volume)::BIGINT AS total_volume
FROM (
  SELECT *, min(close) OVER w AS lo, max(close) OVER w AS hi,
    if(hi = lo, 0, least(floor(10 * (close - lo) / (hi - lo) + 1e-9), 9))::INT AS bin
  FROM complete_bars WINDOW w AS (PARTITION BY symbol)
)
GROUP BY 1, 2, 3, 4
