-- The sliding half hours whose largest trade is over five times their mean.
-- uses: valid_trades
SELECT symbol, to_timestamp((floor(epoch(time) / 600) - back) * 600) AS window_start,
  count(*) AS trades, sum(volume)::BIGINT AS total_volume, max(volume) AS max_volume,
  max_volume * trades / total_volume AS spike_ratio
FROM valid_trades, range(3) AS slides(back)
GROUP BY 1, 2
HAVING max_volume * trades > 5 * total_volume
