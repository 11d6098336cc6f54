-- Hourly ranges by tier and hour of the day, with subtotals.
-- uses: build_price_mart
WITH ranges AS (
    SELECT coalesce(market_cap_category, 'unknown') AS tier, hour(event_timestamp) AS clock_hour,
        100 * (max(max_price) - min(min_price)) / nullif(avg(avg_price), 0) AS range_pct
    FROM build_price_mart GROUP BY symbol, tier, event_date, clock_hour
)
SELECT coalesce(tier, 'all') AS market_cap_category, coalesce(clock_hour, -1)::INT AS hour_of_day,
    count(*) AS coin_hours, avg(range_pct) AS mean_range_pct,
    median(range_pct) AS median_range_pct, max(range_pct) AS max_range_pct
FROM ranges WHERE range_pct IS NOT NULL
GROUP BY CUBE (tier, clock_hour) HAVING count(*) > 0
