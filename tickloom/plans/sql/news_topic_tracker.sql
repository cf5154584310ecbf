-- How often each site's headlines, and all headlines, mention each topic.
-- uses: first_fetches
WITH topics(topic, pattern) AS (
  VALUES ('rates', 'FED|lãi suất'), ('figures', '[0-9] ?%|[$][0-9]'), ('leader', 'zqv'),
    ('terms', 'ĐR[ƯỨƠ]|«ZƯ»')
), tested AS (
  SELECT topic, unnest([source, '*']) AS source, publish_time,
    regexp_matches(title, pattern, 'i') IS TRUE AS hit
  FROM first_fetches, topics
)
SELECT topic, source, count(*) FILTER (hit) AS article_count, avg(hit::INT) AS share,
  min(publish_time) FILTER (hit) AS first_published,
  max(publish_time) FILTER (hit) AS last_published
FROM tested
GROUP BY 1, 2
