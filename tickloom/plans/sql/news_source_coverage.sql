-- Article counts and field completeness per site and time frame.
-- uses: first_fetches
SELECT source, time_frame, count(*) AS article_count,
  min(publish_time) AS first_published, max(publish_time) AS last_published,
  avg(regexp_matches(
    coalesce(COLUMNS('^(title|short_description|content|author)$'), ''), '[^\t-\r\x85\pZ]')::INT
  ) AS "\1_share",
  count(publish_time) / count(*) AS publish_time_share
FROM first_fetches, (SELECT max(fetched_at) AS as_of FROM articles),
  (VALUES ('24h', 24), ('7d', 168), ('30d', 720), ('all', NULL)) AS frames(time_frame, span)
WHERE span IS NULL OR publish_time BETWEEN as_of - to_hours(span) AND as_of
GROUP BY 1, 2
