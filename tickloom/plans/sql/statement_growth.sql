-- Growth of top-level items.
-- uses: current_lines
WITH items AS (
  SELECT symbol, item_id, period, period[:4]::INT AS y, TRY_CAST(period[7] AS INT) AS q,
    sum(value) AS value
  FROM current_lines
  WHERE levels = 1 AND item_id IS NOT NULL AND regexp_full_match(period, '\d{4}(-Q[1-4])?')
  GROUP BY 1, 2, 3
)
SELECT i.symbol, i.item_id, i.period, i.value,
  100 * (i.value - a.value) / nullif(a.value, 0) AS qoq_pct,
  100 * (i.value - b.value) / nullif(b.value, 0) AS yoy_pct
FROM items i
LEFT JOIN items a ON a.symbol = i.symbol AND a.item_id = i.item_id
  AND 4 * a.y + a.q = 4 * i.y + i.q - 1
LEFT JOIN items b ON b.symbol = i.symbol AND b.item_id = i.item_id
  AND b.y = i.y - 1 AND b.q IS NOT DISTINCT FROM i.q
