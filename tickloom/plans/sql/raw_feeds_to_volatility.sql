-- The volatility mart over the bars of the trades and the candles of the responses.
-- uses: trades_to_bar_table, fetched_candles
WITH staged AS (
    SELECT * REPLACE (upper(symbol) AS symbol) FROM trades_to_bar_table WHERE price_usd > 0
), hours AS (
    SELECT symbol, date_trunc('hour', event_timestamp) AS window_hour,
        avg(price_stddev) AS avg_price_stddev,
        max(max_price) - min(min_price) AS hourly_range,
        round(100 * hourly_range / nullif(avg(avg_price), 0), 4) AS hourly_range_pct,
        count(*) AS window_count, avg(avg_price) AS hourly_avg_price,
        min(min_price) AS hourly_low, max(max_price) AS hourly_high
    FROM staged
    GROUP BY symbol, window_hour
), shaped AS (
    SELECT upper(coalesce(ticker, symbol)) AS ticker, candle_time::TIMESTAMP::DATE AS candle_date,
        open, close, round(high - low, 6) AS candle_range,
        round(100 * (close - open) / nullif(open, 0), 4) AS candle_change_pct
    FROM fetched_candles LEFT JOIN coins ON coin_id = lower(symbol)
    WHERE close > 0
), days AS (
    SELECT ticker, candle_date, avg(candle_range) AS avg_candle_range,
        avg(candle_change_pct) AS avg_candle_change_pct,
        count(*) FILTER (close >= open) AS bullish_candles,
        count(*) - bullish_candles AS bearish_candles,
        count(*) AS total_candles
    FROM shaped GROUP BY ticker, candle_date
)
SELECT hours.*, days.* EXCLUDE (ticker, candle_date),
    round(ifnull(hourly_range_pct, 0) + abs(ifnull(avg_candle_change_pct, 0)), 4)
        AS composite_volatility_score
FROM hours
LEFT JOIN coins ON coin_id = lower(symbol)
LEFT JOIN days
    ON days.ticker = upper(coalesce(coins.ticker, symbol)) AND candle_date = window_hour::DATE
