-- Each day's average true range against its symbol's quantiles.
-- uses: complete_bars
SELECT symbol, time, atr, close - 2 * atr AS stop_loss, close + 3 * atr AS take_profit,
  CASE WHEN atr IS NULL OR atr <= 1e-9 THEN NULL
    WHEN atr <= quantile_cont(atr, 0.33) OVER (PARTITION BY symbol) + 1e-9 THEN 'Low'
    WHEN atr <= quantile_cont(atr, 0.67) OVER (PARTITION BY symbol) + 1e-9 THEN 'Medium'
    ELSE 'High' END AS regime
FROM (
  SELECT *, CASE WHEN tr IS NOT NULL AND count(tr) OVER w >= 14
    THEN list_reduce([x::DOUBLE FOR x IN list(tr) OVER w IF x IS NOT NULL],
      lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS atr
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
