-- Each symbol's returns regressed on those of the index.
-- uses: priced_bars
SELECT s.symbol, count(*) AS observations,
  if(count(DISTINCT m.r) > 1, regr_slope(s.r, m.r), NULL) AS beta,
  if(count(DISTINCT m.r) > 1, regr_intercept(s.r, m.r), NULL) AS alpha,
  if(count(DISTINCT m.r) > 1 AND count(DISTINCT s.r) > 1, corr(s.r, m.r), NULL) AS correlation
FROM priced_bars s JOIN priced_bars m USING (time)
WHERE m.symbol = 'MKTINDEX' AND s.symbol != 'MKTINDEX' AND s.r + m.r IS NOT NULL
GROUP BY 1
HAVING count(*) >= 2
