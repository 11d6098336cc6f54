-- The assertions summed up per model.
-- uses: check_staged_bars, check_staged_markets, check_staged_candles
-- uses: check_price_mart, check_volatility_mart
WITH report (model, row_count) AS (
    SELECT 'staged_bars', (SELECT count(*) FROM stage_bars), * FROM check_staged_bars
    UNION ALL
    SELECT 'staged_markets', (SELECT count(*) FROM stage_markets), * FROM check_staged_markets
    UNION ALL
    SELECT 'staged_candles', (SELECT count(*) FROM stage_candles), * FROM check_staged_candles
    UNION ALL
    SELECT 'price_mart', (SELECT count(*) FROM build_price_mart), * FROM check_price_mart
    UNION ALL
    SELECT 'volatility_mart', (SELECT count(*) FROM build_volatility_mart), *
    FROM check_volatility_mart
)
SELECT model, row_count, count(*) AS assertions, count(*) FILTER (NOT passed) AS failed_assertions,
    sum(failures)::BIGINT AS failures, bool_and(passed) AS passed
FROM report GROUP BY model, row_count
