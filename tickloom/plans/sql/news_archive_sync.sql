-- The first article per URL and then per title, cleaned.
-- uses: first_fetches
SELECT url, seq, source, publish_time,
  regexp_replace(
    trim(
      regexp_replace(
        regexp_replace(
          coalesce(COLUMNS(['title', 'short_description', 'content']), ''), '<[^>]+>', '', 'g'),
        '[\t-\r\x85\pZ]+', ' ', 'g'),
      ' '),
    '[^\pL\pN_ \x{100}-\x{FFFF}.,!?;:''-]', '', 'g')
FROM (FROM first_fetches QUALIFY seq = min(seq) OVER (PARTITION BY title))
