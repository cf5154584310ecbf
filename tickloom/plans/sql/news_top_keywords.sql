-- The 20 most frequent headline words per site and overall.
-- uses: first_fetches
SELECT site AS source, keyword,
  row_number() OVER (PARTITION BY site ORDER BY count(*) DESC, keyword)::INT AS rank,
  count(*) AS occurrences
FROM first_fetches, unnest([source, '*']) AS sites(site),
  unnest(regexp_extract_all(lower(title), '[\pL\pN_]+')) AS words(keyword)
WHERE length(keyword) >= 3
GROUP BY site, keyword
QUALIFY rank <= 20
