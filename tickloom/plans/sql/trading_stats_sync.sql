-- The current flow figures with their net and their share of the day's volume.
-- uses: current_flows
SELECT f.symbol, flow_type, trading_date, buy_vol, sell_vol, buy_vol - sell_vol AS net_vol,
  buy_val, sell_val, buy_val - sell_val AS net_val,
  100 * buy_vol / volume AS buy_share_pct, 100 * sell_vol / volume AS sell_share_pct
FROM current_flows f
LEFT JOIN bars b ON b.symbol = f.symbol AND time = trading_date AND volume > 0
