-- Pivot levels from each previous period.
-- uses: complete_bars
SELECT symbol, anchor, period_start, (h + l + c) / 3 AS pivot_point,
  2 * pivot_point - l AS r1, pivot_point + (h - l) AS r2, r1 + (h - l) AS r3,
  2 * pivot_point - h AS s1, pivot_point - (h - l) AS s2, s1 - (h - l) AS s3
FROM (
  SELECT symbol, anchor, date_trunc(unit, time)::DATE AS period_start, lag(max(high)) OVER w AS h,
    lag(min(low)) OVER w AS l, lag(arg_max(close, time)) OVER w AS c
  FROM complete_bars, (VALUES ('D', 'day'), ('W', 'week'), ('M', 'month')) AS anchors(anchor, unit)
  GROUP BY 1, 2, 3
  WINDOW w AS (PARTITION BY symbol, anchor ORDER BY period_start)
)
