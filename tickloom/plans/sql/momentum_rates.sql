-- Rate-of-change indicators.
-- uses: complete_bars
WITH rates AS (
  SELECT *, (high + low) / 2 AS mid, close - lag(close, 10) OVER w AS mom,
    100 * (close / nullif(lag(close, 9) OVER w, 0) - 1) AS roc,
    100 * (close / nullif(lag(close, 10) OVER w, 0) - 1) AS r10,
    100 * (close / nullif(lag(close, 15) OVER w, 0) - 1) AS r15,
    100 * (close / nullif(lag(close, 20) OVER w, 0) - 1) AS r20,
    100 * (close / nullif(lag(close, 30) OVER w, 0) - 1) AS r30
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), summed AS (
  SELECT *, avg(mid) OVER w5 - if(count(mid) OVER w34 = 34, avg(mid) OVER w34, NULL) AS ao,
    if(count(r10) OVER w10 = 10, avg(r10) OVER w10, NULL)
      + 2 * if(count(r15) OVER w10 = 10, avg(r15) OVER w10, NULL)
      + 3 * if(count(r20) OVER w10 = 10, avg(r20) OVER w10, NULL)
      + 4 * if(count(r30) OVER w15 = 15, avg(r30) OVER w15, NULL) AS kst,
    if(count(close) OVER w10 = 10, list(close) OVER w10, NULL) AS ten
  FROM rates
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w5 AS (w ROWS 4 PRECEDING), w10 AS (w ROWS 9 PRECEDING), w15 AS (w ROWS 14 PRECEDING),
    w34 AS (w ROWS 33 PRECEDING)
)
SELECT symbol, time, roc, mom, ao, kst,
  if(count(kst) OVER w9 = 9, avg(kst) OVER w9, NULL) AS kst_signal,
  -list_sum([ten[-k] * k FOR k IN range(1, 11)]) / nullif(list_sum(ten), 0) AS cg,
  if(close > prev, 1, 0) AS increasing, if(close < prev, 1, 0) AS decreasing
FROM summed
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w9 AS (w ROWS 8 PRECEDING)
