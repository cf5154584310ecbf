-- Volume indicators.
-- uses: complete_bars
WITH daily AS (
  SELECT *, if(high = low, 0, volume * (2 * close - high - low) / (high - low)) AS flow,
    (high + low + close) / 3 AS t, t - lag(t) OVER w AS shift,
    if(shift > 1e-9, t * volume, 0) AS up, if(shift < -1e-9, t * volume, 0) AS down,
    (high + low - lag(high + low) OVER w) / 2 * (high - low) * 1e8 / nullif(volume, 0) AS ease,
    if(volume < lag(volume) OVER w AND close > 0 AND prev > 0, close / prev, 1) AS factor
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
SELECT symbol, time, sum(volume * coalesce(sign(close - prev), 1)) OVER w::BIGINT AS obv,
  sum(flow) OVER w AS ad,
  if(count(flow) OVER w20 = 20, sum(flow) OVER w20, NULL) / nullif(sum(volume) OVER w20, 0) AS cmf,
  if(n > 14, 100 * sum(up) OVER w14 / nullif(sum(up + down) OVER w14, 0), NULL) AS mfi,
  if(count(ease) OVER w14 = 14, avg(ease) OVER w14, NULL) AS eom,
  1000 * product(factor) OVER w AS nvi
FROM daily
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w14 AS (w ROWS 13 PRECEDING), w20 AS (w ROWS 19 PRECEDING)
