-- Candle closes against the last stream price of the five minutes before.
-- uses: candles, stage_bars, tickers
WITH stream AS (
    SELECT * FROM stage_bars JOIN tickers USING (symbol)
), matched AS (
    SELECT DISTINCT ON (candles.ticker, candle_time) candles.ticker, candle_date,
        100 * abs(close - price_usd) / price_usd AS difference
    FROM candles
    LEFT JOIN stream ON stream.ticker = candles.ticker
        AND event_timestamp BETWEEN candle_time - INTERVAL 5 MINUTE AND candle_time
    ORDER BY candles.ticker, candle_time, event_timestamp DESC, record_count DESC, price_usd DESC
)
SELECT ticker, candle_date, count(*) AS candles, count(difference) AS compared,
    count(*) FILTER (difference > 0.5) AS mismatches,
    avg(difference) AS mean_diff_pct, max(difference) AS max_diff_pct
FROM matched GROUP BY ALL
