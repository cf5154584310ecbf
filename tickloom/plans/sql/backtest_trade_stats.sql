-- Statistics of the crossover's trades.
-- uses: crossover_backtest
SELECT label AS symbol, count(*) AS trades, avg(if(pnl_pct > 0, 100, 0)) AS win_rate,
  avg(pnl_pct) AS avg_pnl, avg(pnl_pct) FILTER (pnl_pct > 0) AS avg_win,
  avg(pnl_pct) FILTER (pnl_pct < 0) AS avg_loss, sum(pnl_pct) AS total_pnl
FROM (SELECT unnest([symbol, '*']) AS label, pnl_pct FROM crossover_backtest)
GROUP BY label
