-- The latest price at every whole minute, up to 15 minutes old.
-- uses: bars
WITH grid AS (
    SELECT symbol, unnest(generate_series(
        date_trunc('minute', min(event_timestamp)), max(event_timestamp), INTERVAL 1 MINUTE
    )) AS grid_minute
    FROM bars GROUP BY symbol
)
SELECT grid.symbol, grid_minute, price_usd, event_timestamp AS observed_at,
    event_timestamp < grid_minute AS filled
FROM grid ASOF JOIN bars ON grid.symbol = bars.symbol AND grid_minute >= event_timestamp
WHERE grid_minute <= event_timestamp + INTERVAL 15 MINUTE
