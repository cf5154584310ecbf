-- The past 24 hours at each trade time.
-- uses: valid_trades
SELECT symbol, time, first_value(o) OVER w AS open, max(h) OVER w AS high, min(l) OVER w AS low,
  c AS close, sum(traded) OVER w / sum(v) OVER w AS vwap,
  sum(n) OVER w::BIGINT AS trades, sum(v) OVER w::BIGINT AS volume
FROM (
  SELECT symbol, time, arg_min(price, id) AS o, max(price) AS h, min(price) AS l,
    arg_max(price, id) AS c, sum(price * volume) AS traded, sum(volume) AS v, count(*) AS n
  FROM valid_trades GROUP BY 1, 2
)
WINDOW w AS (PARTITION BY symbol ORDER BY epoch_us(time) RANGE 86399999999 PRECEDING)
