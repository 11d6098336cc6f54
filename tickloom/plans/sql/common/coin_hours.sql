-- The staged bars per symbol and hour.
-- uses: stage_bars
SELECT symbol, date_trunc('hour', event_timestamp) AS window_hour,
    avg(price_stddev) AS avg_price_stddev,
    max(max_price) - min(min_price) AS hourly_range,
    round(100 * hourly_range / nullif(avg(avg_price), 0), 4) AS hourly_range_pct,
    count(*) AS window_count, avg(avg_price) AS hourly_avg_price,
    min(min_price) AS hourly_low, max(max_price) AS hourly_high
FROM stage_bars
GROUP BY symbol, window_hour
