-- The recent bars of the TOP100 basket for three lookbacks.
SELECT lookback, symbol, time, close, volume,
  coalesce(close > 50 AND volume > 1000000, false) AS matched
FROM bars, (VALUES ('6W', 45), ('3M', 90), ('100b', NULL)) AS lengths(lookback, span)
WHERE symbol IN (SELECT symbol FROM listing WHERE list_contains(baskets, 'TOP100'))
  AND (span IS NULL OR time >= (SELECT max(time) FROM bars) - span)
QUALIFY span IS NOT NULL
  OR row_number() OVER (PARTITION BY lookback, symbol ORDER BY time DESC) <= 100
