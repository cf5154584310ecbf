-- P/E and P/B side by side.
-- uses: current_values
SELECT name, report_time, pe, pb
FROM (SELECT name, report_time, value AS pe FROM current_values WHERE group_name = 'pe')
FULL JOIN (SELECT name, report_time, value AS pb FROM current_values WHERE group_name = 'pb')
  USING (name, report_time)
