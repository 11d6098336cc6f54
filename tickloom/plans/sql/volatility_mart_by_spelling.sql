-- Each coin's hours with the metrics of that day's candles that have its very symbol.
-- uses: coin_hours, stage_candles
WITH days AS (
    SELECT symbol, candle_date, avg(candle_range) AS avg_candle_range,
        avg(candle_change_pct) AS avg_candle_change_pct,
        count(*) FILTER (close >= open) AS bullish_candles,
        count(*) - bullish_candles AS bearish_candles,
        count(*) AS total_candles
    FROM stage_candles GROUP BY symbol, candle_date
)
SELECT coin_hours.*, days.* EXCLUDE (symbol, candle_date),
    round(ifnull(hourly_range_pct, 0) + abs(ifnull(avg_candle_change_pct, 0)), 4)
        AS composite_volatility_score
FROM coin_hours
LEFT JOIN days ON days.symbol = coin_hours.symbol AND candle_date = window_hour::DATE
