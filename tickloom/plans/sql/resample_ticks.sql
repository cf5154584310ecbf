-- Price bars at seven intervals.
-- uses: valid_trades
SELECT symbol, bar_interval,
  to_timestamp(floor(epoch(local_time) / span) * span - 7 * 3600) AS bar_start,
  arg_min(price, (time, id)) AS open, max(price) AS high, min(price) AS low,
  arg_max(price, (time, id)) AS close, sum(volume)::BIGINT AS volume
FROM valid_trades, (
  VALUES ('1m', 60), ('5m', 300), ('15m', 900), ('30m', 1800), ('1H', 3600), ('4h', 14400),
    ('1D', 86400)
) AS intervals(bar_interval, span)
GROUP BY 1, 2, 3
