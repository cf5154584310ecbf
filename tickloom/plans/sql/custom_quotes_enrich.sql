-- The bars of each symbol's latest price load, if all its records are sound, with indicators.
-- uses: json_loads
WITH quotes AS (
  SELECT target AS symbol, place,
    TRY_CAST(regexp_extract(q ->> 'time', '^\d{4}-\d\d-\d\d$') AS DATE) AS time,
    TRY_CAST(json_extract(q, 'open')::TEXT AS DOUBLE) AS open,
    TRY_CAST(json_extract(q, 'high')::TEXT AS DOUBLE) AS high,
    TRY_CAST(json_extract(q, 'low')::TEXT AS DOUBLE) AS low,
    TRY_CAST(json_extract(q, 'close')::TEXT AS DOUBLE) AS close,
    CASE WHEN json_type(q, 'volume') LIKE '%INT'
      THEN (q ->> 'volume')::BIGINT END AS volume
  FROM (
    FROM json_loads WHERE kind = 'quotes' QUALIFY seq = max(seq) OVER (PARTITION BY target)
  ), unnest(records) WITH ORDINALITY AS t(q, place)
), accepted AS (
  FROM quotes
  QUALIFY place = max(place) OVER (PARTITION BY symbol, time) AND bool_and(
    time IS NOT NULL AND open + high + low + close + volume IS NOT NULL AND volume > 0
  ) OVER (PARTITION BY symbol)
), moves AS (
  SELECT *, close - lag(close) OVER w AS move,
    100 * (close / nullif(lag(close) OVER w, 0) - 1) AS percent
  FROM accepted
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
), smoothed AS (
  SELECT *,
    CASE WHEN (abs(move) + move) / 2 IS NOT NULL AND count((abs(move) + move) / 2) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list((abs(move) + move) / 2) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS gain,
    CASE WHEN abs(move) IS NOT NULL AND count(abs(move)) OVER w >= 14
      THEN list_reduce([x::DOUBLE FOR x IN list(abs(move)) OVER w IF x IS NOT NULL],
        lambda s, x, i: s + (x - s) * if(i <= 14, 1 / i, 1 / 14)) END AS travel
  FROM moves
  WINDOW w AS (PARTITION BY symbol ORDER BY time)
)
SELECT symbol, time, open, high, low, close, volume,
  if(count(close) OVER w20 = 20, avg(close) OVER w20, NULL) AS sma20,
  if(count(close) OVER w50 = 50, avg(close) OVER w50, NULL) AS sma50,
  100 * gain / nullif(travel, 0) AS rsi,
  if(count("percent") OVER w30 = 30, stddev_samp("percent") OVER w30, NULL) AS volatility_30d
FROM smoothed
WINDOW w AS (PARTITION BY symbol ORDER BY time),
  w20 AS (w ROWS 19 PRECEDING), w30 AS (w ROWS 29 PRECEDING), w50 AS (w ROWS 49 PRECEDING)
