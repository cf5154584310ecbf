-- How far each symbol's fetched closes are from the stored ones.
-- uses: preferred_bars
SELECT symbol, source, count(*) AS overlap_bars,
  count(*) FILTER (
    100 * abs(f.close::DECIMAL(24, 6) - b.close::DECIMAL(24, 6)) > b.close::DECIMAL(24, 6)
  ) AS changed_bars,
  max(abs(f.close / b.close - 1)) AS max_change, changed_bars > 0 AS needs_reload
FROM preferred_bars f JOIN bars b USING (symbol, time)
WHERE f.close > 0 AND b.close > 0
GROUP BY symbol, source
