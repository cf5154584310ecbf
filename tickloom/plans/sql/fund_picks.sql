-- The ten best funds by return less a fee penalty.
-- uses: current_values
WITH navs AS (
  SELECT name AS symbol, report_time, value, max(report_time) OVER (PARTITION BY name) AS nav_date
  FROM current_values WHERE group_name = 'nav' AND value > 0
), scored AS (
  SELECT symbol, nav_date, arg_max(value, report_time) AS nav,
    100 * (nav / arg_max(value, report_time) FILTER (report_time <= nav_date - to_months(12)) - 1)
      AS nav_change_12m,
    management_fee, nav_change_12m - 5 * management_fee AS score
  FROM navs JOIN listing USING (symbol) WHERE lower(type) = 'fund'
  GROUP BY symbol, nav_date, management_fee
)
SELECT symbol, row_number() OVER (ORDER BY round(score, 6) DESC, symbol)::INT AS rank,
  * EXCLUDE (symbol)
FROM scored
WHERE round(nav_change_12m, 6) > 20 AND round(management_fee, 6) < 1.5
QUALIFY rank <= 10
