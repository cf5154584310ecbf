-- The stored bars with the last week's fetches upserted.
-- uses: fetched_bars
WITH fresh AS (
  SELECT * EXCLUDE (source) FROM fetched_bars
  WHERE source = 'KBS' AND time >= (SELECT coalesce(max(time) - 7, DATE '2020-06-25') FROM bars)
)
SELECT *, 'fetched' AS origin FROM fresh
UNION ALL
SELECT *, 'stored' FROM bars ANTI JOIN fresh USING (symbol, time)
