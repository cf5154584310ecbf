-- Each fund's assets in three breakdowns.
-- uses: current_stakes
SELECT fund, breakdown, label,
  row_number() OVER (w ORDER BY round(assets, 6) DESC, label)::INT AS rank,
  assets AS net_asset_percent, assets / sum(assets) OVER w AS weight
FROM (
  SELECT holder AS fund, breakdown, coalesce(name, 'unknown') AS label,
    sum(net_asset_percent) AS assets
  FROM (
    SELECT *, unnest(['industry', 'asset_type', 'holding']) AS breakdown,
      unnest([industry, lower(type), symbol]) AS name
    FROM current_stakes LEFT JOIN listing USING (symbol)
    WHERE holder_type = 'fund' AND net_asset_percent > 0
  )
  GROUP BY 1, 2, 3
)
WINDOW w AS (PARTITION BY fund, breakdown)
QUALIFY breakdown != 'holding' OR rank <= 10
