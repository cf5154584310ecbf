-- Each account's positions after all its fills, with their ranks.
-- uses: signed_fills, priced_bars
WITH positions AS (
  SELECT account_id, symbol, sum(shares)::BIGINT AS held, sum(shares * price) AS cost,
    arg_max(price, (time, fill_id)) AS fill_price
  FROM signed_fills GROUP BY ALL
), valued AS (
  SELECT account_id, symbol, held AS quantity, coalesce(close, fill_price) AS last_price,
    held * last_price AS market_value, market_value - cost AS pnl
  FROM positions
  LEFT JOIN (SELECT symbol, arg_max(close, time) AS close FROM priced_bars GROUP BY 1)
    USING (symbol)
)
SELECT *, abs(market_value) / nullif(sum(abs(market_value)) OVER w, 0) AS weight,
  row_number() OVER (w ORDER BY round(abs(market_value), 4) DESC, symbol)::INT AS value_rank,
  row_number() OVER (w ORDER BY round(pnl, 4) DESC, symbol)::INT AS pnl_rank
FROM valued
WINDOW w AS (PARTITION BY account_id)
