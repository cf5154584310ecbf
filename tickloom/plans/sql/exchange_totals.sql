-- The closing boards summed up per exchange.
-- uses: price_board_eod
SELECT trading_date, coalesce(exchange, 'unknown') AS exchange, count(*) AS symbols,
  sum(volume_accumulated)::BIGINT AS total_volume, sum(total_value) AS total_value,
  avg(percent_change) AS mean_change_pct
FROM price_board_eod
GROUP BY 1, 2
