-- The daily, weekly and monthly bars of the index and the main exchange's stocks between two dates.
WITH wanted AS (
  FROM bars
  WHERE time BETWEEN DATE '2021-06-25' AND DATE '2023-09-27' AND (symbol = 'MKTINDEX' OR symbol IN
    (SELECT symbol FROM listing WHERE lower(type) = 'stock' AND upper(exchange) = 'HOSE'))
)
SELECT label AS bar_interval, symbol, date_trunc(unit, wanted.time)::DATE AS time,
  arg_min(open, wanted.time) AS open, max(high) AS high, min(low) AS low,
  arg_max(close, wanted.time) AS close, sum(volume)::BIGINT AS volume
FROM wanted, (VALUES ('1D', 'day'), ('1W', 'week'), ('1M', 'month')) AS intervals(label, unit)
GROUP BY 1, 2, 3
