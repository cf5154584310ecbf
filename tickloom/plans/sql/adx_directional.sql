-- True range, directional movement and ADX.
-- uses: complete_bars
WITH moves AS (
  SELECT *, high::DECIMAL(18, 6) - lag(high::DECIMAL(18, 6)) OVER w AS up,
    lag(low::DECIMAL(18, 6)) OVER w - low::DECIMAL(18, 6) AS down,
    if(up <= greatest(down, 0), 0, up) AS plus, if(down <= greatest(up, 0), 0, down) AS minus
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), smoothed AS (
  SELECT *,
    CASE WHEN tr IS NOT NULL AND count(tr) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(tr) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS atr,
    CASE WHEN plus IS NOT NULL AND count(plus) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(plus) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS dm_plus,
    CASE WHEN minus IS NOT NULL AND count(minus) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(minus) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS dm_minus
  FROM moves
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), directional AS (
  SELECT *, 100 * dm_plus / nullif(atr, 0) AS di_plus, 100 * dm_minus / nullif(atr, 0) AS di_minus,
    100 * abs(di_plus - di_minus) / nullif(di_plus + di_minus, 0) AS dx
  FROM smoothed
)
SELECT symbol, time, tr AS true_range, atr, dm_plus, dm_minus, di_plus, di_minus,
  CASE WHEN dx IS NOT NULL AND count(dx) OVER w >= 14
    THEN list_reduce([x::DOUBLE FOR x IN list(dx) OVER w IF x IS NOT NULL],
      lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS adx
FROM directional
WINDOW w AS (PARTITION BY symbol ORDER BY time)
