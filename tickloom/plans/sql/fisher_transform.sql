-- The Fisher transform, advanced one bar at a time.
-- uses: complete_bars
WITH RECURSIVE placed AS MATERIALIZED (
  SELECT *, (high + low) / 2 AS mid, max(mid) OVER w9 - min(mid) OVER w9 AS height,
    if(height < 1e-9, 0.5, (mid - min(mid) OVER w9) / height) AS place
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w9 AS (w ROWS 8 PRECEDING)
), walk(symbol, n, x, fisher) AS (
  SELECT symbol, n, 0e0, 0e0 FROM placed WHERE n = 8
  UNION ALL
  SELECT b.symbol, b.n, greatest(least(0.66 * (place - 0.5) + 0.67 * x, 0.999), -0.999) AS clipped,
    atanh(clipped) + 0.5 * fisher
  FROM walk p JOIN placed b ON b.symbol = p.symbol AND b.n = p.n + 1
)
SELECT symbol, time, fisher, lag(fisher) OVER w AS fisher_signal
FROM placed LEFT JOIN (FROM walk WHERE n > 8) USING (symbol, n)
WINDOW w AS (PARTITION BY symbol ORDER BY time)
