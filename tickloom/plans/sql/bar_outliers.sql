-- The closes beyond their symbol's quartile fences or three deviations from its mean.
SELECT symbol, time, close,
  q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence,
  CASE WHEN varies THEN (close - mean) / deviation END AS z_score,
  close < lower_fence - 1e-9 OR close > upper_fence + 1e-9 AS iqr_outlier,
  coalesce(abs(z_score) > 3 + 1e-9, false) AS z_outlier
FROM bars JOIN (
  SELECT symbol, quantile_cont(close, 0.25) AS q1, quantile_cont(close, 0.75) AS q3,
    avg(close) AS mean, stddev_samp(close) AS deviation, min(close) < max(close) AS varies
  FROM bars GROUP BY symbol
) USING (symbol)
WHERE iqr_outlier OR z_outlier
