-- Risers, fallers and totals per day and exchange.
-- uses: priced_bars, listed_stocks
SELECT time, exchange, count(*) AS stocks, count(*) FILTER (move > 0) AS advances,
  count(*) FILTER (move < 0) AS declines, count(*) FILTER (move = 0) AS unchanged,
  sum(greatest(volume, 0))::BIGINT AS total_volume, sum(close * greatest(volume, 0)) AS total_value,
  avg(100 * r) AS mean_change_pct,
  count(*) FILTER (move > -10 * base AND move <= -2 * base) AS strong_fall,
  count(*) FILTER (move > -2 * base AND move <= 0) AS slight_fall,
  count(*) FILTER (move > 0 AND move <= 2 * base) AS slight_rise,
  count(*) FILTER (move > 2 * base AND move <= 10 * base) AS strong_rise
FROM (
  SELECT *, prev::DECIMAL(24, 6) AS base, 100 * (close::DECIMAL(24, 6) - base) AS move
  FROM priced_bars JOIN listed_stocks USING (symbol)
)
GROUP BY 1, 2
