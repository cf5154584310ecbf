-- Each day's ten greatest volumes against their 20-bar mean, per kind.
-- uses: current_flows, listed_stocks
WITH volumes AS (
  SELECT symbol, time, unnest(['matched', 'deal']) AS kind,
    unnest([volume, coalesce(buy_vol, 0)]) AS shares
  FROM bars JOIN listed_stocks USING (symbol)
  LEFT JOIN (SELECT *, trading_date AS time FROM current_flows WHERE flow_type = 'deal')
    USING (symbol, time)
  WHERE volume >= 0
), spikes AS (
  SELECT *, avg(shares) OVER w AS mean, 100 * shares / mean AS spike_pct
  FROM volumes
  WINDOW w AS (PARTITION BY symbol, kind ORDER BY time ROWS 19 PRECEDING)
  QUALIFY count(*) OVER w = 20 AND shares > 0 AND mean > 0
)
SELECT time, kind,
  row_number() OVER (PARTITION BY time, kind ORDER BY round(spike_pct, 6) DESC, symbol)
    ::INT AS rank,
  symbol, shares AS volume, mean AS mean_volume_20, spike_pct
FROM spikes
QUALIFY rank <= 10
