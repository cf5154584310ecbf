-- The last value of each series and month.
-- uses: current_values
SELECT group_name, name, date_trunc('month', report_time)::DATE AS period_start,
  report_time, value, unit
FROM current_values
QUALIFY report_time = max(report_time) OVER (PARTITION BY group_name, name, period_start)
