-- The ticker of every symbol in the stored tables.
WITH symbols AS (
    SELECT upper(symbol) AS symbol FROM minute_bars
    UNION SELECT upper(symbol) FROM market_snapshots
    UNION SELECT upper(symbol) FROM ohlc_candles
)
SELECT symbol, upper(coalesce(ticker, symbol)) AS ticker
FROM symbols LEFT JOIN coins ON coin_id = lower(symbol)
