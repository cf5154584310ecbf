-- Monthly activity per stock.
-- uses: current_flows
SELECT symbol, month_start, coalesce(matched_sum, 0)::BIGINT AS total_match_volume,
  coalesce(deal_sum, 0)::BIGINT AS total_deal_volume,
  (coalesce(bought, 0) - coalesce(sold, 0))::BIGINT AS foreign_net_volume,
  coalesce(bids, 0)::BIGINT AS buy_orders, coalesce(offers, 0)::BIGINT AS sell_orders,
  average_match_volume, average_deal_volume,
  coalesce(bid_volume, 0) / nullif(bids, 0) AS avg_buy_order_volume,
  coalesce(offer_volume, 0) / nullif(offers, 0) AS avg_sell_order_volume
FROM (
  SELECT symbol, date_trunc('month', trading_date)::DATE AS month_start,
    sum(buy_vol) FILTER (flow_type = 'deal') AS deal_sum,
    avg(buy_vol) FILTER (flow_type = 'deal') AS average_deal_volume,
    sum(buy_vol) FILTER (flow_type = 'foreign') AS bought,
    sum(sell_vol) FILTER (flow_type = 'foreign') AS sold,
    sum(buy_orders) FILTER (flow_type = 'orders') AS bids,
    sum(sell_orders) FILTER (flow_type = 'orders') AS offers,
    sum(buy_vol) FILTER (flow_type = 'orders') AS bid_volume,
    sum(sell_vol) FILTER (flow_type = 'orders') AS offer_volume
  FROM current_flows GROUP BY 1, 2
) LEFT JOIN (
  SELECT symbol, date_trunc('month', time)::DATE AS month_start, sum(volume) AS matched_sum,
    avg(volume) AS average_match_volume
  FROM bars GROUP BY 1, 2
) USING (symbol, month_start)
