-- Hourly breadth at each stock's latest price.
-- uses: valid_trades, eligible_stocks
WITH trades AS (
  SELECT *, date_trunc('hour', time) AS hour FROM valid_trades JOIN eligible_stocks USING (symbol)
), prices AS (
  SELECT symbol, trading_date, hour_start, arg_max(price, (time, id))::DECIMAL(18, 6) AS price
  FROM trades
  JOIN (SELECT DISTINCT trading_date, hour AS hour_start FROM trades) USING (trading_date)
  WHERE hour <= hour_start GROUP BY 1, 2, 3
), histories AS (
  SELECT symbol, trading_date, list(close::DECIMAL(18, 6) ORDER BY time DESC) AS closes
  FROM (SELECT DISTINCT symbol, trading_date FROM trades) JOIN bars USING (symbol)
  WHERE time < trading_date GROUP BY 1, 2
), standings AS (
  SELECT hour_start, ma_length, list_count(closes[:ma_length - 1]) = ma_length - 1 AS known,
    price * ma_length > price + list_sum(closes[:ma_length - 1]) AS higher
  FROM prices LEFT JOIN histories USING (symbol, trading_date),
    (VALUES (10), (20), (50), (200)) AS lengths(ma_length)
)
SELECT hour_start, ma_length, count(*) AS total_stocks, count(*) FILTER (known) AS valid,
  count(*) FILTER (known AND higher) AS above, 100 * above / greatest(valid, 1) AS pct_above
FROM standings
GROUP BY 1, 2
