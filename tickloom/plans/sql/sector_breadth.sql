-- Daily breadth per sector and length of average.
-- uses: average_standings, listed_stocks
SELECT time, sector, ma_length, count(*) AS total_stocks,
  count(*) FILTER (has_average) AS valid, count(*) FILTER (is_above) AS above,
  100 * above / greatest(valid, 1) AS pct_above
FROM average_standings JOIN listed_stocks USING (symbol)
GROUP BY time, sector, ma_length
