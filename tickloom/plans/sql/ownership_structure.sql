-- Each company's holders, stake bands and foreign room.
-- uses: current_stakes
SELECT s.*, if(listed_shares > 0, 100 * foreign_shares / listed_shares, NULL) AS foreign_pct,
  CASE WHEN listed_shares > 0 AND foreign_limit_pct IS NOT NULL
    THEN greatest(listed_shares * foreign_limit_pct / 100 - foreign_shares, 0) END AS foreign_room
FROM (
  SELECT symbol, count(*) AS holders, coalesce(sum(share_own_percent), 0) AS total_pct,
    coalesce(list_sum(max(share_own_percent, 10)), 0) AS top10_pct,
    coalesce(sum(quantity) FILTER (share_own_percent > 5), 0)::BIGINT AS shares_above_5,
    coalesce(sum(quantity) FILTER (share_own_percent BETWEEN 1 AND 5), 0)::BIGINT AS shares_1_to_5,
    coalesce(sum(quantity) FILTER (share_own_percent < 1), 0)::BIGINT AS shares_below_1,
    coalesce(sum(quantity) FILTER (holder_type = 'foreign'), 0)::BIGINT AS foreign_shares
  FROM current_stakes GROUP BY symbol
) s LEFT JOIN listing USING (symbol)
