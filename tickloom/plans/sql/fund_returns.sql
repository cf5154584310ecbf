-- Each fund's range and trailing changes of net asset value.
-- uses: current_values
SELECT name AS symbol, max(time) AS last_time, arg_max(value, time) AS nav,
  max(value) FILTER (time > as_of - 364) AS high_52w,
  min(value) FILTER (time > as_of - 364) AS low_52w,
  100 * (nav / arg_max(value, time) FILTER (time <= as_of - to_months(1)) - 1) AS return_1m,
  100 * (nav / arg_max(value, time) FILTER (time <= as_of - to_months(3)) - 1) AS return_3m,
  100 * (nav / arg_max(value, time) FILTER (time <= as_of - to_months(6)) - 1) AS return_6m,
  100 * (nav / arg_max(value, time) FILTER (time <= as_of - to_years(1)) - 1) AS return_12m,
  100 * (nav / arg_max(value, time) FILTER (time <= as_of - to_years(2)) - 1) AS return_24m,
  100 * (nav / arg_max(value, time) FILTER (time <= as_of - to_years(3)) - 1) AS return_36m,
  100 * (cbrt(1 + return_36m / 100) - 1) AS return_36m_annualized,
  100 * (nav / arg_min(value, time) - 1) AS return_inception
FROM (
  SELECT *, report_time AS time, max(report_time) OVER () AS as_of
  FROM current_values WHERE group_name = 'nav' AND value > 0
)
GROUP BY name
