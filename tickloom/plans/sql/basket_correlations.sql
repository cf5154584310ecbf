-- The correlation of every two members of a basket.
-- uses: priced_bars
WITH members AS (
  SELECT basket, symbol, time, r
  FROM (SELECT DISTINCT symbol, unnest(baskets) AS basket FROM listing)
  JOIN priced_bars USING (symbol)
  WHERE r IS NOT NULL
)
SELECT basket, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS observations,
  if(min(a.r) < max(a.r) AND min(b.r) < max(b.r), corr(a.r, b.r), NULL) AS correlation
FROM members a JOIN members b USING (basket, time)
WHERE a.symbol < b.symbol
GROUP BY 1, 2, 3
HAVING count(*) >= 2
