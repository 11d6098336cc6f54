-- The cleaned candles with their shapes.
WITH cleaned AS (
    SELECT upper(symbol) AS symbol,
        CASE WHEN regexp_full_match(candle_time,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(candle_time AS TIMESTAMPTZ) END AS candle_time,
        CASE WHEN isfinite(open) THEN open END AS open,
        CASE WHEN isfinite(high) THEN high END AS high,
        CASE WHEN isfinite(low) THEN low END AS low,
        close,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(snapshot_date AS DATE) END AS snapshot_date,
        ingested_at
    FROM ohlc_candles
    WHERE isfinite(close) AND close > 0
)
SELECT symbol, candle_time, candle_time::DATE AS candle_date, open, high, low, close,
    round(high - low, 6) AS candle_range,
    round(close - open, 6) AS candle_change,
    round(100 * (close - open) / nullif(open, 0), 4) AS candle_change_pct,
    if(close >= open, 'bullish', 'bearish') AS candle_direction,
    snapshot_date, ingested_at
FROM cleaned
