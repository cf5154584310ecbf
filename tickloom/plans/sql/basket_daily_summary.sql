-- Each basket's risers, fallers, turnover and leaders per day.
-- uses: priced_bars
WITH members AS (
  SELECT DISTINCT symbol, unnest(baskets) AS basket FROM listing
), days AS (
  SELECT *, round(100 * r, 6) AS change, if(volume > 0, close * volume, NULL) AS value
  FROM priced_bars JOIN members USING (symbol) WHERE basket IS NOT NULL
)
SELECT basket, time, count(*) AS stocks, count(*) FILTER (close > prev) AS advances,
  count(*) FILTER (close < prev) AS declines, count(*) FILTER (close = prev) AS unchanged,
  coalesce(sum(value), 0) AS total_value,
  coalesce(list(symbol ORDER BY change DESC, symbol) FILTER (r > 0), [])[:10] AS gainers,
  coalesce(list(symbol ORDER BY change, symbol) FILTER (r < 0), [])[:10] AS losers,
  coalesce(list(symbol ORDER BY round(value, 6) DESC, symbol) FILTER (value > 0), [])[:10]
    AS most_traded
FROM days
GROUP BY 1, 2
