-- Log returns over exactly one minute.
-- uses: bars
SELECT later.symbol, later.event_timestamp, later.price_usd, earlier.price_usd AS earlier_price,
    ln(later.price_usd / earlier.price_usd) AS log_return
FROM bars AS later
JOIN bars AS earlier ON earlier.symbol = later.symbol
    AND earlier.event_timestamp = later.event_timestamp - INTERVAL 1 MINUTE
