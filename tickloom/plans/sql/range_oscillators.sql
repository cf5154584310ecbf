-- Range oscillators.
-- uses: complete_bars
WITH ranged AS (
  SELECT *, if(count(high) OVER w14 = 14, max(high) OVER w14, NULL) AS hh, min(low) OVER w14 AS ll,
    100 * (close - ll) / nullif(hh - ll, 0) AS place,
    (high + low + close) / 3 AS t, if(count(t) OVER w14 = 14, list(t) OVER w14, NULL) AS typical,
    avg(t) OVER w14 AS mean, close - least(low, prev) AS pressure,
    if(n > 28, 100 / 7 * (
      4 * sum(pressure) OVER w7 / nullif(sum(tr) OVER w7, 0)
      + 2 * sum(pressure) OVER w14 / nullif(sum(tr) OVER w14, 0)
      + sum(pressure) OVER w28 / nullif(sum(tr) OVER w28, 0)), NULL) AS uo
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w7 AS (w ROWS 6 PRECEDING), w14 AS (w ROWS 13 PRECEDING), w28 AS (w ROWS 27 PRECEDING)
), smoothed AS (
  SELECT *, if(count(place) OVER w3 = 3, avg(place) OVER w3, NULL) AS k,
    list_avg([abs(x - mean) FOR x IN typical]) AS distance
  FROM ranged
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w3 AS (w ROWS 2 PRECEDING)
)
SELECT symbol, time, k AS stoch_k, if(count(k) OVER w3 = 3, avg(k) OVER w3, NULL) AS stoch_d,
  -100 * (hh - close) / nullif(hh - ll, 0) AS willr,
  if(distance >= 1e-9, (t - mean) / (0.015 * distance), NULL) AS cci, uo
FROM smoothed
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w3 AS (w ROWS 2 PRECEDING)
