-- Each session's closing board.
-- uses: stream_price_board
SELECT s.symbol, trading_date, upper(trim(exchange, ' ')) AS exchange, close AS reference_price,
  open_price, high_price, low_price, last_price AS close_price,
  last_price - close AS price_change, 100 * price_change / close AS percent_change,
  total_volume AS volume_accumulated, average_price * total_volume AS total_value
FROM stream_price_board s
ASOF LEFT JOIN (FROM bars WHERE close > 0) b ON b.symbol = s.symbol AND trading_date > time
LEFT JOIN listing l ON l.symbol = s.symbol
