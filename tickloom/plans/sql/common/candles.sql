-- One candle per ticker and instant.
-- uses: stage_candles, tickers
SELECT * FROM stage_candles JOIN tickers USING (symbol)
WHERE candle_time IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY ticker, candle_time ORDER BY
    snapshot_date DESC, ingested_at DESC, close DESC, open DESC, high DESC, low DESC)
