-- The latest restatement of each report line.
SELECT * FROM statements QUALIFY seq = max(seq) OVER (PARTITION BY symbol, report, period, line_no)
