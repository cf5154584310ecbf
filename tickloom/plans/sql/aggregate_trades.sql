-- Merged trades, numbered and paged from the newest.
-- uses: valid_trades
SELECT symbol, place AS position, ceil(place / 100)::BIGINT AS page, * EXCLUDE (symbol, place)
FROM (
  SELECT symbol, time, price,
    if(lower(match_type) IN ('buy', 'sell'), lower(match_type), 'unknown') AS side,
    count(*) AS trades, sum(volume)::BIGINT AS volume, min(id) AS first_id, max(id) AS last_id,
    row_number() OVER (PARTITION BY symbol ORDER BY time DESC, max(id) DESC) AS place
  FROM valid_trades
  GROUP BY 1, 2, 3, 4
)
