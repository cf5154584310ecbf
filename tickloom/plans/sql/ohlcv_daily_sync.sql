-- The stored bars with each symbol's valid bars from its best source upserted.
-- uses: preferred_bars
WITH accepted AS (
  FROM preferred_bars WHERE open + close IS NOT NULL AND high >= low AND volume >= 0
)
SELECT symbol, time, coalesce(lower(type), 'unknown') AS instrument,
  coalesce(source, 'stored') AS source, open, high, low, close, volume
FROM (FROM accepted UNION ALL BY NAME FROM bars ANTI JOIN accepted USING (symbol, time))
LEFT JOIN listing USING (symbol)
