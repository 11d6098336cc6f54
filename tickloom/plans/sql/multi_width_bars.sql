-- Bars of 5, 60 and 1440 minutes.
-- uses: bars
WITH widened AS (
    SELECT *, unnest([5, 60, 1440]) AS width_minutes,
        CASE WHEN record_count > 0 AND avg_price + price_stddev IS NOT NULL
            THEN record_count END AS n
    FROM bars
), placed AS (
    SELECT *, to_minutes(width_minutes)
        + time_bucket(to_minutes(width_minutes), event_timestamp - INTERVAL 1 MICROSECOND)
        AS period_end
    FROM widened
), centred AS (
    SELECT *, sum(n * avg_price) OVER period / sum(n) OVER period AS mean
    FROM placed WINDOW period AS (PARTITION BY width_minutes, symbol, period_end)
)
SELECT width_minutes, symbol, period_end,
    first(open_price ORDER BY event_timestamp) AS open_price,
    last(price_usd ORDER BY event_timestamp) AS close_price,
    min(min_price) AS min_price, max(max_price) AS max_price, count(*) AS bars,
    sum(n)::BIGINT AS record_count, max(mean) AS avg_price,
    sqrt(sum(n * (price_stddev ^ 2 + (avg_price - mean) ^ 2)) / sum(n)) AS price_stddev
FROM centred GROUP BY width_minutes, symbol, period_end
