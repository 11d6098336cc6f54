-- The assertions on the staged market snapshots.
-- uses: stage_markets
WITH counts AS (
    SELECT
        count(*) FILTER (symbol IS NULL) AS "symbol not_null",
        count(*) FILTER (price_usd IS NULL) AS "price_usd not_null",
        count(*) FILTER (market_cap IS NULL) AS "market_cap not_null",
        count(*) FILTER (snapshot_date IS NULL) AS "snapshot_date not_null",
        count(*) FILTER (market_cap_category IS NULL) AS "market_cap_category not_null",
        count(*) FILTER (symbol NOT IN (SELECT upper(ticker) FROM coins))
            AS "symbol accepted_values",
        count(*) FILTER (market_cap_category
                NOT IN ('large_cap', 'mid_cap', 'small_cap', 'micro_cap'))
            AS "market_cap_category accepted_values",
        count(*) FILTER (price_usd NOT BETWEEN 0.001 AND 1e7) AS "price_usd between",
        count(*) FILTER (market_cap NOT BETWEEN 0 AND 1e13) AS "market_cap between",
        count(*) FILTER (rank NOT BETWEEN 1 AND 100) AS "rank between",
        count(*) FILTER (price_change NOT BETWEEN -60 AND 60) AS "price_change between"
    FROM stage_markets
)
SELECT split_part(assertion, ' ', 1) AS column_name, split_part(assertion, ' ', 2) AS rule,
    failures, failures = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME assertion VALUE failures)
