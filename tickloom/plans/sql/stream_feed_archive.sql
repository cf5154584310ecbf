-- The recorded feed summarized by event type and date.
-- uses: feed_messages
SELECT if(kept, event_type, 'rejected') AS event_type,
  (make_timestamp(epoch_us(instant)) + INTERVAL 7 HOUR)::DATE AS event_date,
  count(*) AS messages, count(DISTINCT symbol) FILTER (kept) AS symbols,
  min(instant) AS first_time, max(instant) AS last_time
FROM (
  SELECT *, time IS NOT NULL AND event_type IN (
      'stock', 'stockps', 'board', 'boardps', 'index', 'spt', 'soddlot', 'aggregatemarket',
      'aggregateps', 'aggregatecw', 'aggregateetf', 'aggregateforeigngroup',
      'aggregateforeignmarket') AS kept,
    if(kept, time, received_at) AS instant
  FROM feed_messages
)
GROUP BY 1, 2
