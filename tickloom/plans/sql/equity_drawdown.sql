-- Compounded and summed returns, and the drawdown.
-- uses: priced_bars
WITH curves AS (
  SELECT symbol, time, close - prev AS price_change, r AS daily_return,
    product(coalesce(1 + r, 1)) OVER w AS equity, 1 + sum(coalesce(r, 0)) OVER w AS additive_equity
  FROM priced_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), falls AS (
  SELECT *, equity / max(equity) OVER w - 1 AS drawdown
  FROM curves
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
SELECT *, min(drawdown) OVER w AS max_drawdown
FROM falls
WINDOW w AS (PARTITION BY symbol ORDER BY time)
