-- What became of each session's ticks, and the gaps between the valid ones.
-- uses: valid_trades
WITH spaced AS (
  SELECT *, epoch(local_time::TIME) AS now,
    lag(now) OVER (PARTITION BY symbol, trading_date ORDER BY time) AS earlier,
    round(now - earlier - greatest(least(now, 46800) - greatest(earlier, 41400), 0), 6) AS gap
  FROM valid_trades
), sessions AS (
  SELECT symbol, trading_date, count(*) AS kept, sum(volume) AS shares, min(time) AS first_time,
    max(time) AS last_time, count(*) FILTER (gap > 60) AS long_gaps, max(gap) AS max_gap_seconds
  FROM spaced GROUP BY 1, 2
), landed AS (
  SELECT symbol, (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS trading_date,
    count(*) AS rows_read, count(DISTINCT id) AS ids
  FROM ticks GROUP BY 1, 2
)
SELECT symbol, trading_date, rows_read, rows_read - ids AS repeats,
  ids - coalesce(kept, 0) AS rejected, coalesce(kept, 0) AS stored,
  coalesce(shares, 0)::BIGINT AS volume, first_time, last_time,
  coalesce(long_gaps, 0) AS gaps, max_gap_seconds
FROM landed LEFT JOIN sessions USING (symbol, trading_date)
