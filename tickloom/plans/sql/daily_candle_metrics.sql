-- Each ticker's candles per day.
-- uses: stage_candles, tickers
SELECT ticker, candle_date, avg(candle_range) AS avg_candle_range,
    avg(candle_change_pct) AS avg_candle_change_pct,
    count(*) FILTER (close >= open) AS bullish_candles,
    count(*) - bullish_candles AS bearish_candles,
    count(*) AS total_candles
FROM stage_candles JOIN tickers USING (symbol)
GROUP BY ticker, candle_date
