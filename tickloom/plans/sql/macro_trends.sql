-- The latest value of each economic series against its past.
-- uses: current_values
SELECT group_name, name, latest_time, v[1] AS latest, v[1] - v[2] AS change,
  list_avg(v[:12]) AS trend_mean,
  100 * (v[1] - list_min(v)) / nullif(list_max(v) - list_min(v), 0) AS range_position,
  v[1] > trend_mean + 1e-9 AS above_trend,
  len([i FOR i IN range(1, len(v)) IF v[i] > v[i + 1]]) AS ups,
  len([i FOR i IN range(1, len(v)) IF v[i] < v[i + 1]]) AS downs
FROM (
  SELECT group_name, name, max(report_time) AS latest_time,
    list(value ORDER BY report_time DESC) AS v
  FROM current_values WHERE group_name NOT IN ('nav', 'pe', 'pb') GROUP BY 1, 2
)
