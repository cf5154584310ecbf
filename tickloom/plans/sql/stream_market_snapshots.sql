-- Every number in the latest summary per day, event type and scope.
-- uses: feed_messages
WITH latest AS (
  SELECT (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS trading_date, event_type,
    CASE WHEN json_type(body, 'market_code') = 'VARCHAR' THEN body ->> 'market_code'
      WHEN json_type(body, 'group') = 'VARCHAR' THEN body ->> 'group' ELSE 'all' END AS scope,
    if(json_type(body, 'status') = 'VARCHAR', body ->> 'status', NULL) AS session_status,
    time, seq, body
  FROM feed_messages
  WHERE time IS NOT NULL AND event_type IN ('index', 'aggregatemarket', 'aggregateps',
    'aggregatecw', 'aggregateetf', 'aggregateforeigngroup', 'aggregateforeignmarket')
  QUALIFY 1 = row_number()
    OVER (PARTITION BY trading_date, event_type, scope ORDER BY time DESC, seq DESC)
), numbers AS (
  SELECT seq, e.key AS field, e.value::TEXT::DOUBLE AS value
  FROM latest, json_each(body) e WHERE e.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
), names(field, standard) AS (
  VALUES ('index_id', 'id'), ('current_index', 'close_price'), ('open_index', 'open_price'),
    ('change', 'price_change'), ('unchanged', 'no_change')
), figures AS (
  SELECT n.seq, if(taken.seq IS NULL, coalesce(standard, n.field), n.field) AS field, n.value
  FROM numbers n LEFT JOIN names USING (field)
  LEFT JOIN numbers taken ON taken.seq = n.seq AND taken.field = standard
  UNION ALL
  SELECT b.seq, replace(b.field, 'buy', 'net'), b.value - s.value
  FROM numbers b JOIN numbers s ON s.seq = b.seq AND s.field = replace(b.field, 'buy', 'sell')
  ANTI JOIN numbers given ON given.seq = b.seq AND given.field = replace(b.field, 'buy', 'net')
  WHERE regexp_full_match(b.field, '(foreign_)?buy_(volume|value)')
)
SELECT trading_date, event_type, scope, field, time, session_status, value
FROM latest JOIN figures USING (seq)
