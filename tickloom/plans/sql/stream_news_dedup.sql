-- Each URL's first fetch.
-- uses: first_fetches
SELECT url, seq, source, title, publish_time, fetched_at FROM first_fetches
