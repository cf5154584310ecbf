-- Each sell with the buy directly before it.
WITH usable AS (
  SELECT *, (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS day,
    row_number() OVER (PARTITION BY account_id, symbol ORDER BY time, fill_id) AS n
  FROM fills WHERE price > 0 AND quantity > 0 AND upper(side) IN ('BUY', 'SELL')
)
SELECT s.fill_id AS exit_fill_id, b.fill_id AS entry_fill_id, account_id, symbol,
  least(s.quantity, b.quantity) AS quantity, (s.day - b.day)::INT AS holding_days,
  least(s.quantity, b.quantity) * (s.price - b.price) AS pnl,
  100 * (s.price / b.price - 1) AS pnl_pct
FROM usable s JOIN usable b USING (account_id, symbol)
WHERE s.n = b.n + 1 AND upper(s.side) = 'SELL' AND upper(b.side) = 'BUY'
