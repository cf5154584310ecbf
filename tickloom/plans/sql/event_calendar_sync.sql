-- The latest version of each corporate event.
-- uses: json_loads
SELECT e ->> 'symbol' AS symbol,
  if(lower(e ->> 'event_type') IN ('dividend', 'insider', 'agm'),
    lower(e ->> 'event_type'), 'others') AS event_type,
  TRY_CAST(regexp_extract(e ->> 'public_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS public_date,
  year(public_date)::INT AS year, e ->> 'event_title' AS event_title,
  TRY_CAST(regexp_extract(e ->> 'ex_right_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS ex_right_date,
  TRY_CAST(regexp_extract(e ->> 'record_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS record_date,
  TRY_CAST(regexp_extract(e ->> 'payout_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS payout_date,
  TRY_CAST(json_extract(e, 'value')::TEXT AS DOUBLE) AS value
FROM json_loads, unnest(records) WITH ORDINALITY AS t(e, place)
WHERE kind = 'calendar' AND symbol IS NOT NULL AND public_date IS NOT NULL
QUALIFY 1 = row_number()
  OVER (PARTITION BY symbol, event_type, public_date ORDER BY seq DESC, place DESC)
