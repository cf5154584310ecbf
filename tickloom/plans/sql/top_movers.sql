-- Each day's top ten per exchange and ranking.
-- uses: priced_bars, listed_stocks
SELECT time, exchange, ranking,
  row_number() OVER (PARTITION BY time, exchange, ranking ORDER BY round(score, 6) DESC, symbol)
    ::INT AS rank,
  symbol, close, 100 * r AS change_pct, close * volume AS traded_value
FROM (
  SELECT *, unnest(['gainer', 'loser', 'value']) AS ranking,
    unnest([100 * r, -100 * r, close * volume]) AS score
  FROM priced_bars JOIN listed_stocks USING (symbol)
)
WHERE score > 0
QUALIFY rank <= 10
