-- The levels of the latest message for each side of each book.
-- uses: feed_messages, aliases
WITH sides AS (
  SELECT coalesce(listed_symbol, symbol) AS listed, time, body,
    CASE body ->> 'side' WHEN 'B' THEN 'bid' WHEN 'S' THEN 'ask' END AS side
  FROM feed_messages LEFT JOIN aliases USING (symbol)
  WHERE event_type IN ('board', 'boardps')
    AND time IS NOT NULL AND symbol IS NOT NULL AND side IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY listed, side ORDER BY time DESC, seq DESC) = 1
)
SELECT listed AS symbol, side, n::INT AS level, time,
  TRY_CAST(json_extract(body, 'price_' || n)::TEXT AS DOUBLE) AS price,
  TRY_CAST(json_extract(body, 'volume_' || n)::TEXT AS BIGINT) AS volume,
  sum(volume) OVER (PARTITION BY listed, side ORDER BY n)::BIGINT AS cumulative_volume
FROM sides, range(1, 11) AS levels(n)
WHERE price > 0 AND volume > 0
  AND TRY_CAST(json_extract(body, 'volume_' || n)::TEXT AS DOUBLE) % 1 = 0
