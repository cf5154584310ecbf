-- Each valuation series against its own history.
-- uses: current_values
SELECT group_name, name, max(report_time) AS latest_time,
  first(report_time ORDER BY value, report_time) AS min_time,
  first(report_time ORDER BY value DESC, report_time) AS max_time,
  arg_max(value, report_time) AS latest, avg(value) AS mean_value, stddev_samp(value) AS stdev,
  min(value) AS min_value, max(value) AS max_value,
  100 * arg_max(mean_rank, report_time) / count(*) AS percentile,
  CASE WHEN latest < 0.8 * mean_value - 1e-9 THEN 'cheap'
    WHEN latest > 1.2 * mean_value + 1e-9 THEN 'dear' ELSE 'fair' END AS regime
FROM (
  SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS mean_rank
  FROM current_values WHERE group_name IN ('pe', 'pb')
  WINDOW w AS (PARTITION BY group_name, name ORDER BY value)
)
GROUP BY 1, 2
