-- The rows and distinct keys of each nightly dataset.
SELECT 'reference' AS dataset, 'ok' AS status, count(*) AS rows_read,
  count(DISTINCT symbol) AS rows_stored
FROM listing
UNION ALL
SELECT 'ohlcv', 'ok', count(*),
  count(DISTINCT (source, symbol, (make_timestamp(epoch_us(time)) + INTERVAL 7 HOUR)::DATE))
FROM bar_fetches
UNION ALL
SELECT 'trades', 'ok', count(*), count(DISTINCT id) FROM ticks
UNION ALL
SELECT 'trading_stats', 'ok', count(*), count(DISTINCT (symbol, flow_type, trading_date)) FROM flows
UNION ALL
SELECT 'financial', 'ok', count(*), count(DISTINCT (symbol, report, period, line_no))
FROM statements
UNION ALL
SELECT 'news', 'ok', count(*), count(DISTINCT url) FROM articles
