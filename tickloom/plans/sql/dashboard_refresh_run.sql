-- The main values of all six panels for the large-cap coins.
-- uses: tickers, latest_snapshots, live_prices, price_trend, volatility_ranking, candle_table
WITH chosen AS (
    FROM latest_snapshots WHERE market_cap >= 1e10
), spellings AS (
    SELECT symbol FROM tickers WHERE ticker IN (SELECT ticker FROM chosen)
)
SELECT 'live_prices' AS panel, symbol AS coin, event_timestamp AS shown_at, price_usd AS value,
    direction, NULL::BIGINT AS position
FROM live_prices SEMI JOIN spellings USING (symbol)
UNION ALL
SELECT 'price_trend', symbol, event_timestamp, avg_price, NULL, NULL
FROM price_trend SEMI JOIN spellings USING (symbol)
UNION ALL
SELECT 'volatility_ranking', symbol, window_hour, composite_volatility_score, NULL,
    row_number() OVER (ORDER BY position)
FROM volatility_ranking SEMI JOIN spellings USING (symbol)
UNION ALL
SELECT 'market_cap_ranking', ticker, snapshot_date::TIMESTAMPTZ, market_cap, NULL,
    row_number() OVER (ORDER BY market_cap DESC, ticker) AS place
FROM chosen QUALIFY place <= 100
UNION ALL
SELECT 'candle_table', ticker, candle_time, candle_change_pct, candle_direction, position
FROM candle_table SEMI JOIN chosen USING (ticker)
UNION ALL
SELECT 'price_change_ranking', ticker, snapshot_date::TIMESTAMPTZ, price_change, NULL,
    row_number() OVER (ORDER BY price_change DESC, ticker)
FROM chosen
