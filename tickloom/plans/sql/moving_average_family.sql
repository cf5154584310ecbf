-- Window-based trend lines.
-- uses: complete_bars
WITH weighted AS (
  SELECT *, if(count(close) OVER w10 = 10, list(close) OVER w10, NULL) AS ten,
    list_sum([ten[i] * i FOR i IN range(1, 11)]) / 55 AS wma,
    2 * list_sum([ten[5 + i] * i FOR i IN range(1, 6)]) / 15 - wma AS lead,
    [exp(-pow(i - 7.65, 2) / (2 * pow(10 / 6, 2))) FOR i IN range(10)] AS bell
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w10 AS (w ROWS 9 PRECEDING)
)
SELECT symbol, time, if(count(close) OVER w14 = 14, avg(close) OVER w14, NULL) AS sma, wma,
  (3 * lead + 2 * lag(lead) OVER w + lag(lead, 2) OVER w) / 6 AS hma,
  list_sum([ten[i] * bell[i] FOR i IN range(1, 11)]) / list_sum(bell) AS alma,
  if(n >= 20, sum(close * volume) OVER w20 / nullif(sum(volume) OVER w20, 0), NULL) AS vwma,
  if(n >= 14, regr_intercept(close, n) OVER w14 + n * regr_slope(close, n) OVER w14, NULL) AS linreg
FROM weighted
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w14 AS (w ROWS 13 PRECEDING), w20 AS (w ROWS 19 PRECEDING)
