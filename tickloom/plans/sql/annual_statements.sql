-- The top-level lines of the annual reports.
-- uses: current_lines
SELECT symbol, report, period, line_no, levels, coalesce(item_en, item) AS item, item_id, value
FROM current_lines
WHERE levels = 1 AND regexp_full_match(period, '\d{4}')
