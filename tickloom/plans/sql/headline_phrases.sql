-- Every occurrence of a phrase of two to five words in an article's title and summary.
-- uses: first_fetches
SELECT url, fetched_at, size::INT AS words,
  unnest([array_to_string(tokens[i:i + size - 1], ' ') FOR i IN range(1, len(tokens) - size + 2)])
    AS phrase
FROM (
  SELECT url, fetched_at, list_filter(
    regexp_extract_all(lower(concat(title, ' ', short_description)), '[\pL\pN_]+'),
    lambda token: length(token) >= 3) AS tokens
  FROM first_fetches
), range(2, 6) AS sizes(size)
