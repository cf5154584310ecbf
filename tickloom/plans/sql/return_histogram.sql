-- Daily returns in 50 bins per symbol.
-- uses: priced_bars
SELECT symbol, bin, lo + bin * (hi - lo) / 50 AS return_from,
  lo + (bin + 1) * (hi - lo) / 50 AS return_to, count(*) AS days
FROM (
  SELECT *, min(r) OVER w AS lo, max(r) OVER w AS hi,
    if(hi - lo < 1e-12, 0, least(floor(50 * (r - lo) / (hi - lo) + 1e-9), 49))::INT AS bin
  FROM priced_bars WHERE r IS NOT NULL WINDOW w AS (PARTITION BY symbol)
)
GROUP BY 1, 2, 3, 4
