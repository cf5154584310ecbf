-- Each symbol's coverage, gaps and staleness.
SELECT *,
  (SELECT count(DISTINCT time) FROM bars WHERE time BETWEEN first_time AND last_time) - row_count
    AS missing_sessions,
  (max(last_time) OVER () - last_time)::INT AS days_behind, days_behind > 5 AS stale
FROM (
  SELECT symbol, count(*) AS row_count, min(time) AS first_time, max(time) AS last_time,
    max(gap)::INT AS max_gap_days,
    first(time ORDER BY gap DESC, time) FILTER (gap IS NOT NULL) AS max_gap_end,
    count(*) FILTER (gap > 5) AS long_gaps
  FROM (SELECT *, time - lag(time) OVER (PARTITION BY symbol ORDER BY time) AS gap FROM bars)
  GROUP BY symbol
)
