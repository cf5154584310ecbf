-- Market breadth over the refreshed panel, which also holds the symbols that are no longer listed.
-- uses: eligible_stocks, fetched_bars
WITH kept AS (
  SELECT symbol, time, close FROM bars
  WHERE symbol IN (FROM eligible_stocks) OR symbol NOT IN (SELECT symbol FROM listing)
), fresh AS (
  SELECT symbol, time, close FROM fetched_bars JOIN eligible_stocks USING (symbol)
  WHERE source = 'KBS' AND time >= (SELECT coalesce(max(time) - 7, DATE '2020-06-25') FROM kept)
), panel AS (
  SELECT *, close::DECIMAL(18, 6) AS price
  FROM (FROM fresh UNION ALL FROM kept ANTI JOIN fresh USING (symbol, time))
), standings AS (
  SELECT time,
    if(count(price) OVER w10 = 10, price * 10 > sum(price) OVER w10, NULL) AS a10,
    if(count(price) OVER w20 = 20, price * 20 > sum(price) OVER w20, NULL) AS a20,
    if(count(price) OVER w50 = 50, price * 50 > sum(price) OVER w50, NULL) AS a50,
    if(count(price) OVER w200 = 200, price * 200 > sum(price) OVER w200, NULL) AS a200
  FROM panel
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w10 AS (w ROWS 9 PRECEDING), w20 AS (w ROWS 19 PRECEDING), w50 AS (w ROWS 49 PRECEDING),
    w200 AS (w ROWS 199 PRECEDING)
), levels AS (
  SELECT DISTINCT ON (time) time, close AS index_close
  FROM (FROM fetched_bars WHERE source = 'KBS' UNION ALL BY NAME FROM bars)
  WHERE symbol = 'MKTINDEX'
  ORDER BY time, source NULLS LAST
)
SELECT time, index_close, count(*) AS total_stocks,
  count(a10) AS valid_ma10, count(a20) AS valid_ma20,
  count(a50) AS valid_ma50, count(a200) AS valid_ma200,
  count(*) FILTER (a10) AS gt_ma10, count(*) FILTER (a20) AS gt_ma20,
  count(*) FILTER (a50) AS gt_ma50, count(*) FILTER (a200) AS gt_ma200,
  100 * gt_ma10 / greatest(valid_ma10, 1) AS pct_ma10,
  100 * gt_ma20 / greatest(valid_ma20, 1) AS pct_ma20,
  100 * gt_ma50 / greatest(valid_ma50, 1) AS pct_ma50,
  100 * gt_ma200 / greatest(valid_ma200, 1) AS pct_ma200
FROM standings JOIN levels USING (time)
WHERE time >= DATE '2021-06-25'
GROUP BY time, index_close
