-- Snake-case ids of report lines.
-- uses: current_lines
SELECT symbol, report, period, line_no, levels, base_id,
  concat_ws('_', base_id, nullif(
    row_number() OVER (PARTITION BY symbol, report, period, base_id ORDER BY line_no) - 1, 0)
  ) AS line_id
FROM (
  SELECT *, strip_accents(replace(lower(if(trim(item_en, ' ') != '', item_en, item)), 'đ', 'd'))
      AS plain,
    coalesce(nullif(trim(regexp_replace(plain, '[^a-z0-9]+', '_', 'g'), '_'), ''), 'item')
      AS base_id
  FROM current_lines
)
