-- Each day's largest foreign net buys and sells, checked against the top movers.
-- uses: current_flows, priced_bars, listed_stocks
SELECT trading_date, if(net_value > 0, 'buy', 'sell') AS side,
  row_number() OVER (PARTITION BY trading_date, side ORDER BY round(abs(net_value), 6) DESC, symbol)
    ::INT AS rank,
  symbol, net_value, coalesce(r > 0, false) AS top_gainer, coalesce(r < 0, false) AS top_loser
FROM (SELECT *, buy_val - sell_val AS net_value FROM current_flows WHERE flow_type = 'foreign')
LEFT JOIN (
  SELECT symbol, time AS trading_date, r FROM priced_bars JOIN listed_stocks USING (symbol)
  QUALIFY 20 >= row_number()
    OVER (PARTITION BY time, sign(r) ORDER BY round(abs(100 * r), 6) DESC, symbol)
) USING (symbol, trading_date)
WHERE net_value != 0
QUALIFY rank <= 20
