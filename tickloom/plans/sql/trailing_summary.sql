-- Each symbol's 52-week range and trailing returns.
SELECT symbol, max(time) AS last_time, arg_max(close, time) AS last_close,
  max(close) FILTER (time > as_of - 364) AS high_52w,
  min(close) FILTER (time > as_of - 364) AS low_52w,
  100 * (last_close / arg_max(close, time) FILTER (time <= as_of - to_months(1)) - 1) AS return_1m,
  100 * (last_close / arg_max(close, time) FILTER (time <= as_of - to_months(3)) - 1) AS return_3m,
  100 * (last_close / arg_max(close, time) FILTER (time <= as_of - to_months(6)) - 1) AS return_6m,
  100 * (last_close / arg_max(close, time) FILTER (time <= as_of - to_years(1)) - 1) AS return_12m,
  100 * (last_close / arg_max(close, time) FILTER (time <= as_of - to_years(2)) - 1) AS return_24m,
  100 * (last_close / arg_max(close, time) FILTER (time <= as_of - to_years(3)) - 1) AS return_36m,
  100 * (cbrt(1 + return_36m / 100) - 1) AS return_36m_annualized,
  100 * (last_close / arg_min(close, time) - 1) AS return_inception
FROM bars, (SELECT max(time) AS as_of FROM bars)
WHERE close > 0
GROUP BY symbol
