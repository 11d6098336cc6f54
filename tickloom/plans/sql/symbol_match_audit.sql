-- The rows that each bar symbol matches, by spelling and by ticker.
-- uses: stage_bars, stage_markets, stage_candles, tickers
WITH b AS (
    SELECT symbol, ticker, count(*) AS bars FROM stage_bars JOIN tickers USING (symbol) GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM stage_markets WHERE symbol = b.symbol) AS literal_snapshots,
    (SELECT count(*) FROM stage_candles WHERE symbol = b.symbol) AS literal_candles,
    (SELECT count(*) FROM stage_markets JOIN tickers USING (symbol) WHERE ticker = b.ticker)
        AS ticker_snapshots,
    (SELECT count(*) FROM stage_candles JOIN tickers USING (symbol) WHERE ticker = b.ticker)
        AS ticker_candles,
    (SELECT count(*) FROM coins WHERE upper(ticker) = b.ticker) AS coins_with_ticker
FROM b
