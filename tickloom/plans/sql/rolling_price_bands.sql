-- The mean of the last 20 prices, with bands.
-- uses: bars
SELECT symbol, event_timestamp, price_usd,
    CASE WHEN count(*) OVER recent = 20 THEN avg(price_usd) OVER recent END AS moving_avg,
    moving_avg - 2 * stddev_pop(price_usd) OVER recent AS lower_band,
    moving_avg + 2 * stddev_pop(price_usd) OVER recent AS upper_band
FROM bars
WINDOW recent AS (PARTITION BY symbol ORDER BY event_timestamp ROWS 19 PRECEDING)
