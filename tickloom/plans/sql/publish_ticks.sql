-- One tick per well-formed trade.
-- uses: trades
SELECT seq, symbol AS message_key, symbol, price_usd, event_timestamp FROM trades
