-- The closed trades of the 20/50 crossover.
-- uses: priced_bars
WITH signals AS (
  SELECT *, close::DECIMAL(18, 6) AS price,
    if(n >= 50, sign(50 * sum(price) OVER w20 - 20 * sum(price) OVER w50), 0) AS signal
  FROM priced_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w20 AS (w ROWS 19 PRECEDING), w50 AS (w ROWS 49 PRECEDING)
), jumps AS (
  FROM signals QUALIFY signal * lag(signal) OVER (PARTITION BY symbol ORDER BY time) = -1
)
SELECT symbol, time AS entry_date, lead(time) OVER w AS exit_date, close AS entry_price,
  lead(close) OVER w AS exit_price, 100 * (exit_price - close) / close AS pnl_pct
FROM jumps
WINDOW w AS (PARTITION BY symbol ORDER BY time)
QUALIFY signal = 1 AND lead(signal) OVER w = -1
