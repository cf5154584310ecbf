-- The yearly correlation of each breadth line with the index.
-- uses: average_standings, eligible_stocks
SELECT year(time)::INT AS year, ma_length, count(*) AS sessions, avg(breadth) AS mean_breadth,
  CASE WHEN count(DISTINCT breadth) > 1 AND count(DISTINCT close) > 1
    THEN corr(breadth, close) END AS correlation
FROM (
  SELECT time, ma_length, 100 * count(*) FILTER (is_above) / count(*) AS breadth
  FROM average_standings JOIN eligible_stocks USING (symbol)
  WHERE has_average AND time >= DATE '2021-06-25'
  GROUP BY time, ma_length
) JOIN bars USING (time)
WHERE symbol = 'MKTINDEX' AND close IS NOT NULL
GROUP BY 1, 2
