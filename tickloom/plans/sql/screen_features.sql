-- Each stock's measures at its last usable bar.
-- uses: listed_stocks
WITH usable AS (
  FROM bars WHERE close > 0 AND volume IS NOT NULL
), market AS (
  SELECT time, close FROM usable WHERE symbol = 'MKTINDEX'
), histories AS (
  SELECT symbol, max(time) AS day, list(close ORDER BY time) AS c, list(volume ORDER BY time) AS v
  FROM usable JOIN listed_stocks USING (symbol) GROUP BY symbol
), moves AS (
  SELECT *, [greatest(c[i + 1] - c[i], 0) FOR i IN range(1, len(c))] AS gains,
    [abs(c[i + 1] - c[i]) FOR i IN range(1, len(c))] AS travel
  FROM histories
), measures AS (
  SELECT m.*, 100 * (c[-1] / base.close - 1) AS return_3m,
    100 * (now.close / earlier.close - 1) AS index_return,
    CASE WHEN len(c) >= 12 THEN
      list_reduce(c, lambda s, x, i: s + (x - s) * if(i <= 12, 1 / i, 2 / 13)) END AS e12,
    CASE WHEN len(c) >= 20 THEN
      list_reduce(c, lambda s, x, i: s + (x - s) * if(i <= 20, 1 / i, 2 / 21)) END AS e20,
    CASE WHEN len(c) >= 26 THEN
      list_reduce(c, lambda s, x, i: s + (x - s) * if(i <= 26, 1 / i, 2 / 27)) END AS e26,
    CASE WHEN len(c) >= 50 THEN
      list_reduce(c, lambda s, x, i: s + (x - s) * if(i <= 50, 1 / i, 2 / 51)) END AS e50,
    CASE WHEN len(c) >= 200 THEN
      list_reduce(c, lambda s, x, i: s + (x - s) * if(i <= 200, 1 / i, 2 / 201)) END AS e200,
    CASE WHEN len(gains) >= 14 THEN
      list_reduce(gains, lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS gained,
    CASE WHEN len(travel) >= 14 THEN
      list_reduce(travel, lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS moved
  FROM moves m
  ASOF LEFT JOIN usable base ON base.symbol = m.symbol AND day - 90 >= base.time
  ASOF LEFT JOIN market now ON day >= now.time
  ASOF LEFT JOIN market earlier ON day - 90 >= earlier.time
)
SELECT symbol, day AS time, c[-1] AS close,
  if(len(c) >= 30, list_avg([c[-i] * v[-i] FOR i IN range(1, 31)]), NULL) AS adtv,
  if(len(c) >= 30, 100 * (v[-1] / nullif(list_avg(v[-30:]), 0) - 1), NULL) AS volume_breakout,
  if(len(c) >= 30, 100 * (list_max(c[-30:]) / list_min(c[-30:]) - 1), NULL) AS fluctuation,
  return_3m, return_3m - index_return AS vs_index,
  if(return_3m IS NULL, NULL, 100 * (rank() OVER (ORDER BY round(return_3m, 6) NULLS LAST) - 1))
    / nullif(count(return_3m) OVER () - 1, 0) AS rs,
  100 * (c[-1] / e20 - 1) AS price_ema20, 100 * (e20 / e50 - 1) AS ema20_ema50,
  100 * (e50 / e200 - 1) AS ema50_ema200, e12 - e26 AS macd, 100 * gained / nullif(moved, 0) AS rsi
FROM measures
