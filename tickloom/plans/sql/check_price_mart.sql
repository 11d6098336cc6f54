-- The assertions on the enriched-price mart.
-- uses: build_price_mart
WITH counts AS (
    SELECT
        count(*) FILTER (symbol IS NULL) AS "symbol not_null",
        count(*) FILTER (price_usd IS NULL) AS "price_usd not_null",
        count(*) FILTER (avg_price IS NULL) AS "avg_price not_null",
        count(*) FILTER (event_timestamp IS NULL) AS "event_timestamp not_null",
        count(*) FILTER (event_date IS NULL) AS "event_date not_null",
        count(*) FILTER (symbol NOT IN (SELECT upper(coin_id) FROM coins))
            AS "symbol accepted_values",
        count(*) FILTER (price_usd NOT BETWEEN 0.001 AND 1e7) AS "price_usd between",
        count(*) FILTER (avg_price NOT BETWEEN 0.001 AND 1e7) AS "avg_price between",
        (count(*) NOT BETWEEN 1 AND 10000000)::BIGINT AS "* row_count"
    FROM build_price_mart
)
SELECT split_part(assertion, ' ', 1) AS column_name, split_part(assertion, ' ', 2) AS rule,
    failures, failures = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME assertion VALUE failures)
