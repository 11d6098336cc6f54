-- The assertions on the staged candles.
-- uses: stage_candles
WITH counts AS (
    SELECT
        count(*) FILTER (symbol IS NULL) AS "symbol not_null",
        count(*) FILTER (candle_time IS NULL) AS "candle_time not_null",
        count(*) FILTER (open IS NULL) AS "open not_null",
        count(*) FILTER (high IS NULL) AS "high not_null",
        count(*) FILTER (low IS NULL) AS "low not_null",
        count(*) FILTER (close IS NULL) AS "close not_null",
        count(*) FILTER (candle_direction IS NULL) AS "candle_direction not_null",
        count(*) FILTER (snapshot_date IS NULL) AS "snapshot_date not_null",
        count(*) FILTER (symbol NOT IN (SELECT upper(unnest([ticker, coin_id])) FROM coins))
            AS "symbol accepted_values",
        count(*) FILTER (candle_direction NOT IN ('bullish', 'bearish'))
            AS "candle_direction accepted_values",
        count(*) FILTER (open NOT BETWEEN 0.001 AND 1e7) AS "open between",
        count(*) FILTER (high NOT BETWEEN 0.001 AND 1e7) AS "high between",
        count(*) FILTER (low NOT BETWEEN 0.001 AND 1e7) AS "low between",
        count(*) FILTER (close NOT BETWEEN 0.001 AND 1e7) AS "close between"
    FROM stage_candles
)
SELECT split_part(assertion, ' ', 1) AS column_name, split_part(assertion, ' ', 2) AS rule,
    failures, failures = 0 AS passed
FROM (UNPIVOT counts ON COLUMNS(*) INTO NAME assertion VALUE failures)
