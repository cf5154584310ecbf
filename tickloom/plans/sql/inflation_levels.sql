-- The latest reading of each consumer price series, with its label.
-- uses: current_values
SELECT name, max(report_time) AS latest_time, arg_max(value, report_time) AS latest,
  avg(value) AS mean_value,
  CASE WHEN latest > 5 THEN 'high' WHEN latest > 3 THEN 'moderate' ELSE 'low' END AS level
FROM current_values
WHERE group_name = 'cpi'
GROUP BY 1
