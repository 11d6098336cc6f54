-- Each coin's hours with the candle metrics of its ticker on that day.
-- uses: coin_hours, tickers, daily_candle_metrics
SELECT coin_hours.*, days.* EXCLUDE (ticker, candle_date),
    round(ifnull(hourly_range_pct, 0) + abs(ifnull(avg_candle_change_pct, 0)), 4)
        AS composite_volatility_score
FROM coin_hours
JOIN tickers USING (symbol)
LEFT JOIN daily_candle_metrics AS days
    ON days.ticker = tickers.ticker AND candle_date = window_hour::DATE
