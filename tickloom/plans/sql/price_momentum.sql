-- Changes against the last price that is one to two horizons old.
-- uses: bars
WITH based AS (
    SELECT symbol, event_timestamp, price_usd,
        last_value(price_usd) OVER (history
            RANGE BETWEEN INTERVAL 10 MINUTE PRECEDING AND INTERVAL 5 MINUTE PRECEDING) AS base_5m,
        last_value(price_usd) OVER (history
            RANGE BETWEEN INTERVAL 2 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING) AS base_1h,
        last_value(price_usd) OVER (history
            RANGE BETWEEN INTERVAL 48 HOUR PRECEDING AND INTERVAL 24 HOUR PRECEDING) AS base_24h
    FROM bars WINDOW history AS (PARTITION BY symbol ORDER BY event_timestamp)
)
SELECT symbol, event_timestamp, price_usd,
    100 * (price_usd - base_5m) / base_5m AS change_5m_pct,
    100 * (price_usd - base_1h) / base_1h AS change_1h_pct,
    100 * (price_usd - base_24h) / base_24h AS change_24h_pct
FROM based
