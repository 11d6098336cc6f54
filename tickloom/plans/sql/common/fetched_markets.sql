-- The rows of the market table, without the time of loading.
-- uses: listings
SELECT symbol, name, numbers[1] AS price_usd, numbers[2] AS market_cap, numbers[3] AS volume_24h,
    numbers[4] AS price_change, coalesce(try_cast(trunc(numbers[5]) AS BIGINT), 0) AS rank,
    numbers[6] AS fdv, snapshot_date
FROM listings
