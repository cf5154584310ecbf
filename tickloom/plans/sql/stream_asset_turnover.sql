-- Turnover per day and asset group, from each symbol's latest message and each deal.
-- uses: feed_messages, aliases
WITH messages AS (
  SELECT (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS trading_date,
    coalesce(listed_symbol, symbol) AS listed, event_type = 'spt' AS deal,
    TRY_CAST(json_extract(body, if(deal, 'volume', 'total_volume'))::TEXT AS DOUBLE) AS number,
    if(number = floor(number), number::BIGINT, NULL) AS volume,
    TRY_CAST(json_extract(body, if(deal, 'value', 'average_price'))::TEXT AS DOUBLE) AS amount
  FROM feed_messages LEFT JOIN aliases USING (symbol)
  WHERE event_type IN ('stock', 'stockps', 'spt') AND time IS NOT NULL AND symbol IS NOT NULL
  QUALIFY 1 = row_number()
    OVER (PARTITION BY trading_date, listed, if(deal, payload, '') ORDER BY time DESC, seq DESC)
)
SELECT trading_date, coalesce(lower(type), 'unknown') AS asset_group,
  count(*) FILTER (NOT deal) AS symbols,
  coalesce(sum(volume) FILTER (NOT deal), 0)::BIGINT AS total_volume,
  coalesce(sum(volume * amount) FILTER (NOT deal), 0) AS total_value,
  count(*) FILTER (deal) AS deals,
  coalesce(sum(volume) FILTER (deal), 0)::BIGINT AS put_through_volume,
  coalesce(sum(amount) FILTER (deal), 0) AS put_through_value
FROM messages LEFT JOIN listing ON listed = symbol
GROUP BY 1, 2
