-- The assertions on the volatility mart.
-- uses: build_volatility_mart
WITH counts AS (
    SELECT
        count(*) FILTER (symbol IS NULL) AS "symbol not_null",
        count(*) FILTER (window_hour IS NULL) AS "window_hour not_null",
        count(*) FILTER (hourly_avg_price IS NULL) AS "hourly_avg_price not_null",
        count(*) FILTER (hourly_low IS NULL) AS "hourly_low not_null",
        count(*) FILTER (hourly_high IS NULL) AS "hourly_high not_null",
        count(*) FILTER (composite_volatility_score IS NULL)
            AS "composite_volatility_score not_null",
        count(*) FILTER (window_count IS NULL) AS "window_count not_null",
        count(*) FILTER (symbol NOT IN (SELECT upper(coin_id) FROM coins))
            AS "symbol accepted_values",
        count(*) FILTER (hourly_avg_price NOT BETWEEN 0.001 AND 1e7) AS "hourly_avg_price between",
        count(*) FILTER (hourly_low NOT BETWEEN 0.001 AND 1e7) AS "hourly_low between",
        count(*) FILTER (hourly_high NOT BETWEEN 0.001 AND 1e7) AS "hourly_high between",
        count(*) FILTER (composite_volatility_score NOT BETWEEN 0 AND 200)
            AS "composite_volatility_score between",
        count(*) FILTER (window_count NOT BETWEEN 1 AND 10000) AS "window_count between",
        (count(*) NOT BETWEEN 1 AND 10000000)::BIGINT AS "* row_count"
    FROM build_volatility_mart
)
SELECT split_part(assertion, ' ', 1) AS column_name, split_part(assertion, ' ', 2) AS rule,
    failures, failures = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME assertion VALUE failures)
