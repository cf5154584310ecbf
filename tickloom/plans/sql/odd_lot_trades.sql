-- The valid trades of under 100 shares.
-- uses: valid_trades
SELECT id, symbol, time, price, volume, match_type FROM valid_trades WHERE volume < 100
