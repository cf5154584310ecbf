-- The daily share of eligible stocks above each moving average, beside the index.
-- uses: average_standings, eligible_stocks
SELECT time, index_close, count(DISTINCT symbol) AS total_stocks,
  count(*) FILTER (has_average AND ma_length = 10) AS valid_ma10,
  count(*) FILTER (has_average AND ma_length = 20) AS valid_ma20,
  count(*) FILTER (has_average AND ma_length = 50) AS valid_ma50,
  count(*) FILTER (has_average AND ma_length = 200) AS valid_ma200,
  count(*) FILTER (is_above AND ma_length = 10) AS gt_ma10,
  count(*) FILTER (is_above AND ma_length = 20) AS gt_ma20,
  count(*) FILTER (is_above AND ma_length = 50) AS gt_ma50,
  count(*) FILTER (is_above AND ma_length = 200) AS gt_ma200,
  100 * gt_ma10 / greatest(valid_ma10, 1) AS pct_ma10,
  100 * gt_ma20 / greatest(valid_ma20, 1) AS pct_ma20,
  100 * gt_ma50 / greatest(valid_ma50, 1) AS pct_ma50,
  100 * gt_ma200 / greatest(valid_ma200, 1) AS pct_ma200
FROM average_standings
JOIN eligible_stocks USING (symbol)
JOIN (SELECT time, close AS index_close FROM bars WHERE symbol = 'MKTINDEX') USING (time)
WHERE time >= DATE '2021-06-25'
GROUP BY time, index_close
