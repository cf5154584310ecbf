-- Parent links followed one at a time, until the top or a company seen before.
-- uses: current_stakes
WITH RECURSIVE links AS (
  SELECT symbol, holder AS parent, share_own_percent AS stake FROM current_stakes
  WHERE holder_type = 'company' AND share_own_percent > 50 AND holder != symbol
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY share_own_percent DESC, holder) = 1
), walk(symbol, top, depth, stake, visited) AS (
  SELECT symbol, parent, 1, stake, [symbol] FROM links
  UNION ALL
  SELECT w.symbol, l.parent, depth + 1, w.stake * l.stake / 100, list_append(visited, top)
  FROM walk w JOIN links l ON l.symbol = w.top WHERE NOT list_contains(visited, top)
)
SELECT symbol, parent, top AS ultimate_parent, depth, ends.stake AS effective_pct,
  top IS NULL AS in_loop
FROM links LEFT JOIN (FROM walk WHERE top NOT IN (SELECT symbol FROM links)) ends USING (symbol)
