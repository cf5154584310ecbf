-- Weekly and monthly bars.
-- uses: complete_bars
SELECT symbol, bar_interval, date_trunc(unit, time)::DATE AS period_start,
  first(open ORDER BY time) AS open, max(high) AS high, min(low) AS low,
  last(close ORDER BY time) AS close, sum(volume)::BIGINT AS volume, count(*) AS sessions
FROM complete_bars, (VALUES ('1W', 'week'), ('1M', 'month')) AS periods(bar_interval, unit)
GROUP BY 1, 2, 3
