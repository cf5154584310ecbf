-- The latest correction of each day's flow figures.
SELECT * FROM flows QUALIFY seq = max(seq) OVER (PARTITION BY symbol, flow_type, trading_date)
