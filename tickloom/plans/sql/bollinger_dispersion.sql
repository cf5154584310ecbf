-- Rolling dispersion.
-- uses: complete_bars
WITH moments AS (
  SELECT *, if(count(close) OVER w14 = 14, avg(close) OVER w14, NULL) AS bb_mid,
    if(count(close) OVER w14 = 14, stddev_samp(close) OVER w14, NULL) AS stdev,
    if(min(close) OVER w14 = max(close) OVER w14, 0, stddev_pop(close) OVER w14) AS sigma,
    if(count(close) OVER w30 = 30, var_samp(close) OVER w30, NULL) AS variance,
    if(count(close) OVER w30 = 30, list(close) OVER w30, NULL) AS thirty,
    avg(close) OVER w30 AS mean,
    if(n >= 14, 100 * (close / nullif(max(close) OVER w14, 0) - 1), NULL) AS dip
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w14 AS (w ROWS 13 PRECEDING), w30 AS (w ROWS 29 PRECEDING)
)
SELECT symbol, time, bb_mid - 2 * sigma AS bb_lower, bb_mid, bb_mid + 2 * sigma AS bb_upper,
  100 * (bb_upper - bb_lower) / nullif(bb_mid, 0) AS bb_width,
  (close - bb_lower) / nullif(bb_upper - bb_lower, 0) AS bb_percent, stdev, variance,
  list_avg([abs(x - mean) FOR x IN thirty]) AS mad,
  sqrt(if(count(dip * dip) OVER w14 = 14, avg(dip * dip) OVER w14, NULL)) AS ulcer_index
FROM moments
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w14 AS (w ROWS 13 PRECEDING)
