-- Every oversold bar's first exit, chained so that a trade begins only after the last one ended.
WITH RECURSIVE usable AS (
  SELECT *, lag(close) OVER w AS prev, if(close < prev, 0, close - prev) AS up,
    abs(close - prev) AS move,
    if(prev IS NULL, NULL, greatest(high - low, abs(high - prev), abs(low - prev))) AS tr
  FROM bars WHERE close > 0 AND open + high + low + volume IS NOT NULL
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), measured AS (
  SELECT *,
    CASE WHEN tr IS NOT NULL AND count(tr) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(tr) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS atr,
    CASE WHEN up IS NOT NULL AND count(up) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(up) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS gain,
    CASE WHEN move IS NOT NULL AND count(move) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(move) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS travel
  FROM usable
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), chances AS MATERIALIZED (
  SELECT e.symbol, e.time AS entry_date, e.close AS entry_price, e.atr, min(x.time) AS exit_date,
    arg_min(x.low <= e.close - 2 * atr + 1e-9, x.time) AS stopped
  FROM measured e LEFT JOIN usable x ON x.symbol = e.symbol AND x.time > e.time
    AND (x.low <= e.close - 2 * atr + 1e-9 OR x.high >= e.close + 3 * atr - 1e-9)
  WHERE 100 * gain / nullif(travel, 0) < 30 - 1e-9
  GROUP BY 1, 2, 3, 4
), taken AS (
  FROM chances QUALIFY entry_date = min(entry_date) OVER (PARTITION BY symbol)
  UNION ALL
  SELECT c.* FROM taken t JOIN chances c ON c.symbol = t.symbol AND c.entry_date > t.exit_date
  QUALIFY c.entry_date = min(c.entry_date) OVER (PARTITION BY c.symbol)
)
SELECT symbol, entry_date, exit_date, entry_price,
  entry_price + if(stopped, -2, 3) * atr AS exit_price,
  100 * (exit_price - entry_price) / entry_price AS pnl_pct, if(stopped, 'SL', 'TP') AS exit_reason
FROM taken
WHERE exit_date IS NOT NULL
