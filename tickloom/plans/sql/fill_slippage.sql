-- Each fill against its session's volume-weighted price.
-- uses: stream_price_board
SELECT fill_id, account_id, symbol, trading_date, average_price AS session_vwap,
  CASE upper(side) WHEN 'BUY' THEN price - average_price WHEN 'SELL' THEN average_price - price END
    AS slippage,
  10000 * slippage / average_price AS slippage_bps, slippage * quantity AS slippage_cost
FROM (SELECT *, (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE AS trading_date FROM fills)
LEFT JOIN stream_price_board USING (symbol, trading_date)
