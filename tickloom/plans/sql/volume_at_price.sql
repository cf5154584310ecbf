-- Volume by side at each price of each session.
-- uses: valid_trades
SELECT symbol, trading_date, price,
  sum(if(lower(match_type) = 'buy', volume, 0))::BIGINT AS buy_volume,
  sum(if(lower(match_type) = 'sell', volume, 0))::BIGINT AS sell_volume,
  sum(volume)::BIGINT - buy_volume - sell_volume AS undefined_volume,
  sum(volume)::BIGINT AS total_volume,
  sum(volume) / sum(sum(volume)) OVER (PARTITION BY symbol, trading_date) AS session_share
FROM valid_trades
GROUP BY 1, 2, 3
