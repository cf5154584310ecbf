-- Gain-and-loss oscillators.
-- uses: rsi_line
WITH ranged AS (
  SELECT *,
    if(n >= 14, 100 * sum(up) OVER w14 / nullif(sum(up + down) OVER w14, 0), NULL) AS rsi_simple,
    if(n >= 10, 100 * sum(up - down) OVER w9 / nullif(sum(up + down) OVER w9, 0), NULL) AS cmo,
    if(count(rsi) OVER w14 = 14, max(rsi) OVER w14, NULL) - min(rsi) OVER w14 AS height,
    if(height >= 1e-9, 100 * (rsi - min(rsi) OVER w14) / height, NULL) AS place
  FROM rsi_line
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w9 AS (w ROWS 8 PRECEDING), w14 AS (w ROWS 13 PRECEDING)
), smoothed AS (
  SELECT *, if(count(place) OVER w3 = 3, avg(place) OVER w3, NULL) AS k
  FROM ranged
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w3 AS (w ROWS 2 PRECEDING)
)
SELECT symbol, time, rsi, rsi_simple, cmo, k AS stochrsi_k,
  if(count(k) OVER w3 = 3, avg(k) OVER w3, NULL) AS stochrsi_d
FROM smoothed
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w3 AS (w ROWS 2 PRECEDING)
