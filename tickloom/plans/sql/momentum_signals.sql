-- Momentum signals.
-- uses: macd_lines
SELECT symbol, time, macd, macd_signal, roc, obv,
  ahead AND NOT lag(ahead, 1, false) OVER w AS macd_turn,
  coalesce(macd_turn AND roc > 1e-9 AND obv > lag(obv) OVER w, false) AS buy
FROM (
  SELECT *, coalesce(macd > macd_signal + 1e-9, false) AS ahead,
    100 * (close / nullif(lag(close, 9) OVER w, 0) - 1) AS roc,
    sum(volume * coalesce(sign(close - prev), 1)) OVER w::BIGINT AS obv
  FROM macd_lines
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
WINDOW w AS (PARTITION BY symbol ORDER BY time)
