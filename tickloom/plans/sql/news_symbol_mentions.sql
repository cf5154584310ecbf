-- The headlines that name each listed stock.
-- uses: first_fetches, listed_stocks
SELECT symbol, count(url) AS article_count, count(DISTINCT source) AS source_count,
  min(publish_time) AS first_published, max(publish_time) AS last_published
FROM listed_stocks
LEFT JOIN (SELECT *, regexp_extract_all(lower(title), '[\pL\pN_]+') AS words FROM first_fetches)
  ON list_contains(words, lower(symbol))
GROUP BY symbol
