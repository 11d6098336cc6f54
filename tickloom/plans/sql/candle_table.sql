-- Each ticker's 48 newest candles.
-- uses: candles
SELECT ticker, row_number() OVER (PARTITION BY ticker ORDER BY candle_time DESC)::INT AS position,
    candle_time, open, high, low, close, candle_change_pct, candle_direction
FROM candles
QUALIFY position <= 48
