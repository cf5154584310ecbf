-- The listing summarized by asset type, exchange and category.
SELECT coalesce(nullif(lower(trim(type, ' ')), ''), 'unknown') AS asset_type,
  coalesce(nullif(upper(trim(exchange, ' ')), ''), 'unknown') AS exchange,
  coalesce(nullif(if(lower(trim(type, ' ')) = 'fund', fund_type, sector), ''), 'unknown')
    AS category,
  count(*) AS instruments, count(DISTINCT icb_code) AS industries,
  coalesce(sum(list_unique(baskets)), 0)::BIGINT AS memberships, avg(management_fee) AS mean_fee
FROM listing
GROUP BY 1, 2, 3
