-- The ten largest tracked coins of each day.
-- uses: listings
SELECT snapshot_date,
    row_number() OVER (PARTITION BY snapshot_date ORDER BY numbers[2] DESC, coin_id)::INT
        AS position,
    coin_id, numbers[2] AS market_cap, numbers[1] AS price_usd
FROM listings
QUALIFY position <= 10
