-- Each account's worth on each day, from all its fills up to that day.
-- uses: signed_fills, priced_bars, index_closes
WITH positions AS (
  SELECT account_id, symbol, c.time, sum(shares) AS held, sum(shares * price) AS cost,
    arg_max(price, (f.time, fill_id)) AS fill_price
  FROM signed_fills f JOIN (SELECT time FROM bars UNION SELECT day FROM signed_fills) c
    ON f.day <= c.time
  GROUP BY ALL
), days AS (
  SELECT account_id, p.time, 1000000 - sum(cost) AS cash,
    sum(greatest(held, 0) * coalesce(close, fill_price)) AS long_value,
    sum(least(held, 0) * coalesce(close, fill_price)) AS short_value,
    cash + long_value + short_value AS equity, min(p.time) OVER (PARTITION BY account_id) AS start
  FROM positions p ASOF LEFT JOIN priced_bars b ON p.symbol = b.symbol AND p.time >= b.time
  GROUP BY 1, 2
)
SELECT d.* EXCLUDE (start), if(equity > 0, (long_value - short_value) / equity, NULL) AS exposure,
  equity / greatest(max(equity) OVER (PARTITION BY account_id ORDER BY d.time), 1000000) - 1
    AS drawdown,
  1000000 * today.close / base.close AS benchmark
FROM days d
ASOF LEFT JOIN index_closes today ON d.time >= today.time
ASOF LEFT JOIN index_closes base ON d.start >= base.time
