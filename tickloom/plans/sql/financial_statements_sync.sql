-- The current report lines of well-formed periods, without lines that never have a value.
-- uses: current_lines
SELECT symbol, report, period, line_no, period[:4]::INT AS year,
  TRY_CAST(period[7] AS INT) AS quarter, item, item_id, value, public_date
FROM current_lines
WHERE regexp_full_match(period, '\d{4}(-Q[1-4])?')
QUALIFY count(value) OVER (PARTITION BY symbol, report, line_no) > 0
