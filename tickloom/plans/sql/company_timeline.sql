-- Each listed company's profile, news and events.
-- uses: first_fetches, event_calendar_sync
WITH records AS (
  SELECT unnest(list_distinct(regexp_extract_all(
      concat_ws(' ', title, short_description, content), '[\p{L}\p{N}_]+'))) AS symbol,
    'news' AS kind,
    (make_timestamp(epoch_us(coalesce(publish_time, fetched_at))) + INTERVAL 7 HOUR)::DATE
      AS event_date,
    title, url, NULL::DOUBLE AS value
  FROM first_fetches
  UNION ALL SELECT symbol, event_type, public_date, event_title, NULL, value
  FROM event_calendar_sync
  UNION ALL SELECT symbol, 'profile', NULL, NULL, NULL, NULL FROM listing
)
SELECT symbol, organ_name, exchange, industry, listed_shares, kind, event_date, title, url, value
FROM listing JOIN records USING (symbol)
WHERE lower(type) = 'stock'
