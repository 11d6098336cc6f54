-- Each symbol's last price against the one before.
-- uses: bar_price_direction
SELECT DISTINCT ON (symbol) * FROM bar_price_direction ORDER BY symbol, event_timestamp DESC
