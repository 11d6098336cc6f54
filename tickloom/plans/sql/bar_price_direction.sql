-- Every price against the one before.
-- uses: bars
SELECT symbol, event_timestamp, price_usd,
    lag(price_usd) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS prev_price,
    CASE sign(price_usd - prev_price) WHEN 1 THEN 'up' WHEN -1 THEN 'down' WHEN 0 THEN 'flat' END
        AS direction
FROM bars
