-- Indicators from rolling highs and lows.
-- uses: complete_bars
WITH extremes AS (
  SELECT *,
    if(n >= 9, (max(high) OVER w9 + min(low) OVER w9) / 2, NULL) AS tenkan,
    if(n >= 14, (max(high) OVER w14 + min(low) OVER w14) / 2, NULL) AS midprice,
    if(n >= 26, (max(high) OVER w26 + min(low) OVER w26) / 2, NULL) AS kijun,
    if(n >= 52, (max(high) OVER w52 + min(low) OVER w52) / 2, NULL) AS senkou,
    if(count(low) OVER w20 = 20, min(low) OVER w20, NULL) AS donchian_lower,
    if(count(high) OVER w20 = 20, max(high) OVER w20, NULL) AS donchian_upper,
    if(n >= 15, 100 * (14 - n + arg_max(n, (high, n)) OVER w15) / 14, NULL) AS aroon_up,
    if(n >= 15, 100 * (14 - n + arg_max(n, (-low, n)) OVER w15) / 14, NULL) AS aroon_down
  FROM complete_bars
  WINDOW w AS (PARTITION BY symbol ORDER BY time),
    w9 AS (w ROWS 8 PRECEDING), w14 AS (w ROWS 13 PRECEDING), w15 AS (w ROWS 14 PRECEDING),
    w20 AS (w ROWS 19 PRECEDING), w26 AS (w ROWS 25 PRECEDING), w52 AS (w ROWS 51 PRECEDING)
)
SELECT symbol, time, tenkan, kijun, lag((tenkan + kijun) / 2, 26) OVER w AS span_a,
  lag(senkou, 26) OVER w AS span_b, lead(close, 26) OVER w AS chikou, midprice,
  donchian_lower, (donchian_lower + donchian_upper) / 2 AS donchian_mid, donchian_upper,
  aroon_up, aroon_down, aroon_up - aroon_down AS aroon_osc
FROM extremes
WINDOW w AS (PARTITION BY symbol ORDER BY time)
