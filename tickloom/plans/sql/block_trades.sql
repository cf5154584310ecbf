-- The feed's negotiated deals, each message once.
-- uses: feed_messages
SELECT seq, symbol, time, body ->> 'transaction_type' AS transaction_type,
  TRY_CAST(json_extract(body, 'price')::TEXT AS DOUBLE) AS price,
  CASE WHEN TRY_CAST(json_extract(body, 'volume')::TEXT AS DOUBLE) % 1 = 0
    THEN (body ->> 'volume')::BIGINT END AS volume,
  TRY_CAST(json_extract(body, 'value')::TEXT AS DOUBLE) AS value
FROM feed_messages
WHERE event_type = 'spt' AND time IS NOT NULL
QUALIFY seq = min(seq) OVER (PARTITION BY payload)
