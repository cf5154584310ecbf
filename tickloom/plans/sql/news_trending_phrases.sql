-- The 20 most frequent phrases.
-- uses: headline_phrases
SELECT phrase, row_number() OVER (ORDER BY count(*) DESC, phrase)::INT AS rank, words,
  count(*) AS occurrences, count(DISTINCT url) AS article_count
FROM headline_phrases
GROUP BY phrase, words
QUALIFY rank <= 20
