-- The usable fills with their local date, and their quantity negative for a sale.
SELECT *, (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS day,
  if(upper(side) = 'BUY', quantity, -quantity) AS shares
FROM fills
WHERE price > 0 AND quantity > 0 AND upper(side) IN ('BUY', 'SELL')
