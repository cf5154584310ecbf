-- Futures and warrants against their underlyings.
SELECT b.symbol, b.time, lower(type) AS instrument, underlying_symbol,
  (maturity_date - b.time)::INT AS days_to_maturity, b.close, u.close AS underlying_close,
  CASE WHEN instrument = 'future' THEN b.close - u.close END AS basis,
  CASE WHEN instrument = 'warrant' AND exercise_ratio > 0 AND u.close + exercise_price IS NOT NULL
    THEN greatest(u.close - exercise_price, 0) / exercise_ratio END AS intrinsic_value,
  CASE WHEN instrument = 'warrant' AND exercise_ratio > 0
    THEN exercise_price + b.close * exercise_ratio END AS break_even
FROM bars b JOIN listing USING (symbol)
LEFT JOIN bars u ON u.symbol = underlying_symbol AND u.time = b.time AND u.close > 0
WHERE b.close > 0 AND instrument IN ('future', 'warrant')
