-- Totals per day and exchange from each stock's and each market's latest message.
-- uses: feed_messages
WITH latest AS (
  SELECT *, (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS trading_date,
    if(event_type = 'stock', symbol, body ->> 'market_code') AS subject
  FROM feed_messages WHERE time IS NOT NULL AND subject IS NOT NULL
  QUALIFY 1 = row_number()
    OVER (PARTITION BY event_type, subject, trading_date ORDER BY time DESC, seq DESC)
), stocks AS (
  SELECT trading_date, coalesce(upper(trim(exchange, ' ')), 'unknown') AS exchange,
    TRY_CAST(json_extract(body, 'change')::TEXT AS DOUBLE) AS change,
    CASE WHEN TRY_CAST(json_extract(body, 'total_volume')::TEXT AS DOUBLE) % 1 = 0
      THEN (body ->> 'total_volume')::BIGINT END AS volume
  FROM latest LEFT JOIN listing USING (symbol) WHERE event_type = 'stock'
), abroad AS (
  SELECT trading_date, CASE subject WHEN '10' THEN 'HOSE' WHEN '02' THEN 'HNX' END AS exchange,
    CASE WHEN TRY_CAST(json_extract(body, 'buy_volume')::TEXT AS DOUBLE) % 1 = 0
      THEN (body ->> 'buy_volume')::BIGINT END AS bought,
    CASE WHEN TRY_CAST(json_extract(body, 'sell_volume')::TEXT AS DOUBLE) % 1 = 0
      THEN (body ->> 'sell_volume')::BIGINT END AS sold
  FROM latest WHERE event_type = 'aggregateforeignmarket'
)
SELECT trading_date, exchange, count(*) AS symbols, count(*) FILTER (change > 0) AS advances,
  count(*) FILTER (change < 0) AS declines, count(*) FILTER (change = 0) AS no_change,
  coalesce(sum(volume), 0)::BIGINT AS total_volume, max(bought - sold) AS foreign_net_volume
FROM stocks LEFT JOIN abroad USING (trading_date, exchange)
GROUP BY 1, 2
