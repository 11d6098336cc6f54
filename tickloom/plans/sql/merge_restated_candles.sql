-- The incoming candles, and the stored ones that none of them replaces.
-- uses: candles, fetched_candles
WITH fetched AS (
    SELECT upper(coalesce(ticker, symbol)) AS ticker, candle_time::TIMESTAMPTZ AS candle_time,
        open, high, low, close,
        CASE WHEN regexp_full_match(snapshot_date, '\d{4}-\d\d-\d\d')
            THEN try_cast(snapshot_date AS DATE) END AS snapshot_date
    FROM fetched_candles LEFT JOIN coins ON coin_id = lower(symbol)
    WHERE close > 0
), incoming AS (
    SELECT DISTINCT ON (ticker, candle_time) * FROM fetched
    ORDER BY ticker, candle_time, snapshot_date DESC, close DESC, open DESC, high DESC, low DESC
)
SELECT i.*,
    CASE WHEN s.close IS NULL THEN 'inserted'
        WHEN i.open = s.open AND i.high = s.high AND i.low = s.low AND i.close = s.close
        THEN 'unchanged' ELSE 'updated' END AS action
FROM incoming AS i LEFT JOIN candles AS s USING (ticker, candle_time)
UNION ALL
SELECT ticker, candle_time, open, high, low, close, snapshot_date, 'kept'
FROM candles ANTI JOIN incoming USING (ticker, candle_time)
