-- Typical prices and running volume-weighted prices.
-- uses: complete_bars
SELECT symbol, time, (high + low) / 2 AS hl2, (high + low + close) / 3 AS hlc3,
  (open + high + low + close) / 4 AS ohlc4,
  if(volume > 0, hlc3 * volume / volume, NULL) AS vwap_day,
  if(sum(volume) OVER wk > 0, sum(hlc3 * volume) OVER wk / sum(volume) OVER wk, NULL) AS vwap_week,
  if(sum(volume) OVER mo > 0, sum(hlc3 * volume) OVER mo / sum(volume) OVER mo, NULL) AS vwap_month
FROM complete_bars
WINDOW wk AS (PARTITION BY symbol, date_trunc('week', time) ORDER BY time),
  mo AS (PARTITION BY symbol, date_trunc('month', time) ORDER BY time)
