-- The feed's trades, each message once.
-- uses: feed_messages, aliases
SELECT seq, event_type, coalesce(listed_symbol, m.symbol) AS symbol, time,
  TRY_CAST(json_extract(body, 'last_price')::TEXT AS DOUBLE) AS price,
  CASE WHEN TRY_CAST(json_extract(body, 'last_volume')::TEXT AS DOUBLE) % 1 = 0
    THEN (body ->> 'last_volume')::BIGINT END AS volume,
  TRY_CAST(json_extract(body, 'change')::TEXT AS DOUBLE) AS price_change,
  TRY_CAST(json_extract(body, 'change_percent')::TEXT AS DOUBLE) AS percent_change,
  TRY_CAST(json_extract(body, 'ceiling_actual')::TEXT AS DOUBLE) AS ceiling_price,
  CASE WHEN TRY_CAST(json_extract(body, 'total_volume')::TEXT AS DOUBLE) % 1 = 0
    THEN (body ->> 'total_volume')::BIGINT END AS total_volume,
  body ->> 'side' AS side, body ->> 'session_id' AS session_id
FROM feed_messages m LEFT JOIN aliases USING (symbol)
WHERE event_type IN ('stock', 'stockps') AND time IS NOT NULL AND m.symbol IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY event_type, payload)
