-- The parabolic stop-and-reverse, advanced one bar at a time.
-- uses: complete_bars
WITH RECURSIVE bounded AS MATERIALIZED (
  SELECT *, min(low) OVER two AS lowest, max(high) OVER two AS highest
  FROM complete_bars
  WINDOW two AS (PARTITION BY symbol ORDER BY time ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
), walk(symbol, n, candidate, flips, sar, extreme, af, direction) AS (
  SELECT symbol, n, 0e0, false, if(close < prev, highest, lowest), if(close < prev, low, high),
    2e-2, if(close < prev, -1, 1)
  FROM bounded WHERE n = 2
  UNION ALL
  SELECT b.symbol, b.n,
    if(direction = 1, least(sar + af * (extreme - sar), lowest),
      greatest(sar + af * (extreme - sar), highest)) AS next,
    if(direction = 1, low < next - 1e-9, high > next + 1e-9) AS breached,
    if(breached, extreme, next),
    CASE WHEN breached THEN if(direction = 1, low, high)
      WHEN direction = 1 THEN greatest(extreme, high) ELSE least(extreme, low) END AS farthest,
    CASE WHEN breached THEN 0.02 WHEN farthest != extreme THEN least(af + 0.02, 0.2) ELSE af END,
    if(breached, -direction, direction)
  FROM walk p JOIN bounded b ON b.symbol = p.symbol AND b.n = p.n + 1
)
SELECT symbol, time, sar, af, direction FROM bounded LEFT JOIN walk USING (symbol, n)
