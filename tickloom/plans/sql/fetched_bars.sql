-- The last fetch per source, symbol and trading date, in our price unit and free of NaN.
-- NaN is found as text, because DuckDB may answer isnan() from file statistics that leave it out.
SELECT symbol, day AS time, source,
  nullif(COLUMNS(['open', 'high', 'low', 'close'])::TEXT, 'nan')::DOUBLE / unit, volume
FROM (
  SELECT *, (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS day,
    if(source = 'VND', 1000, 1) AS unit
  FROM bar_fetches
)
QUALIFY seq = max(seq) OVER (PARTITION BY source, symbol, day)
