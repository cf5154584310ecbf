-- Each symbol's minute closes with their smoothed averages, advanced one minute at a time.
-- Until an average has its full length of inputs it is their plain mean.
-- uses: valid_trades
WITH RECURSIVE minutes AS MATERIALIZED (
  SELECT symbol, date_trunc('minute', time) AS minute_start, arg_max(price, (time, id)) AS close,
    row_number() OVER (PARTITION BY symbol ORDER BY minute_start) AS n
  FROM valid_trades GROUP BY 1, 2
), walk(symbol, minute_start, close, n, gain, loss, fast, slow, signal) AS (
  SELECT *, 0e0, 0e0, close, close, 0e0 FROM minutes WHERE n = 1
  UNION ALL
  SELECT m.*,
    gain + (greatest(m.close - p.close, 0) - gain) / least(p.n, 14),
    loss + (greatest(p.close - m.close, 0) - loss) / least(p.n, 14),
    fast + (m.close - fast) * if(m.n <= 12, 1 / m.n, 2 / 13) AS new_fast,
    slow + (m.close - slow) * if(m.n <= 26, 1 / m.n, 2 / 27) AS new_slow,
    signal + (new_fast - new_slow - signal)
      * CASE WHEN m.n < 26 THEN 0 WHEN m.n <= 34 THEN 1 / (m.n - 25) ELSE 2 / 10 END
  FROM walk p JOIN minutes m ON m.symbol = p.symbol AND m.n = p.n + 1
)
SELECT symbol, minute_start, close,
  CASE WHEN n > 14 THEN 100 * gain / nullif(gain + loss, 0) END AS rsi,
  CASE WHEN n >= 26 THEN fast - slow END AS macd, CASE WHEN n >= 34 THEN signal END AS macd_signal
FROM walk
