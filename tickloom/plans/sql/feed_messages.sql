-- The feed's events with their payload as JSON; `time` is null for an unreadable one.
SELECT *, body ->> 'symbol' AS symbol,
  try_strptime((body ->> 'timestamp') || '+07', '%Y-%m-%d %H:%M:%S%z') AS time
FROM (SELECT *, TRY_CAST(payload AS JSON) AS body FROM feed_events)
