-- The market index's positive closes.
SELECT time, close FROM bars WHERE symbol = 'MKTINDEX' AND close > 0
