-- The Keltner channel and squeezes.
-- uses: complete_bars
WITH measured AS (
  SELECT *, close - lag(close, 10) OVER w AS mom, stddev_pop(close) OVER w20 AS sigma,
    if(count(tr) OVER w20 = 20, avg(tr) OVER w20, NULL) AS mean_range,
    CASE WHEN close IS NOT NULL AND count(close) OVER w >= 20
      THEN list_reduce([x::DOUBLE FOR x IN list(close) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 20, 1 / i, 2 / 21)) END AS kc_mid,
    CASE WHEN tr IS NOT NULL AND count(tr) OVER w >= 20
      THEN list_reduce([x::DOUBLE FOR x IN list(tr) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 20, 1 / i, 2 / 21)) END AS reach
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w20 AS (w ROWS 19 PRECEDING)
)
SELECT symbol, time, kc_mid - 2 * reach AS kc_lower, kc_mid, kc_mid + 2 * reach AS kc_upper,
  if(count(mom) OVER w6 = 6, avg(mom) OVER w6, NULL) AS squeeze_momentum,
  coalesce(2 * mean_range > 2 * sigma + 1e-9, false) AS squeeze_wide,
  coalesce(1.5 * mean_range > 2 * sigma + 1e-9, false) AS squeeze_normal,
  coalesce(mean_range > 2 * sigma + 1e-9, false) AS squeeze_narrow
FROM measured
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w6 AS (w ROWS 5 PRECEDING)
