-- Each day's 20 most frequent phrases.
-- uses: headline_phrases
SELECT (make_timestamp(epoch_us(fetched_at)) + INTERVAL 7 HOUR)::DATE AS fetch_date, phrase,
  row_number() OVER (PARTITION BY fetch_date ORDER BY count(*) DESC, phrase)::INT AS rank,
  count(*) AS occurrences
FROM headline_phrases
GROUP BY 1, 2
QUALIFY rank <= 20
