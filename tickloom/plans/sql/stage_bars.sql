-- The cleaned bars.
SELECT upper(symbol) AS symbol, price_usd,
    CASE WHEN isfinite(avg_price) THEN avg_price END AS avg_price,
    CASE WHEN isfinite(min_price) THEN min_price END AS min_price,
    CASE WHEN isfinite(max_price) THEN max_price END AS max_price,
    CASE WHEN isfinite(price_stddev) THEN price_stddev END AS price_stddev,
    CASE WHEN isfinite(open_price) THEN open_price END AS open_price,
    CASE WHEN isfinite(close_price) THEN close_price END AS close_price,
    record_count, window_start, window_end, event_timestamp, event_timestamp::DATE AS event_date
FROM minute_bars
WHERE isfinite(price_usd) AND price_usd > 0
