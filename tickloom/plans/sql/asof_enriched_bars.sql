-- Every price with the last snapshot loaded by then.
-- uses: bars, stage_markets, tickers
WITH loads AS (
    SELECT * EXCLUDE (symbol, price_usd), try_cast(ingested_at AS TIMESTAMPTZ) AS known_at
    FROM stage_markets JOIN tickers USING (symbol)
    WHERE regexp_full_match(ingested_at,
        '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
)
SELECT DISTINCT ON (symbol, event_timestamp) symbol, event_timestamp, price_usd, known_at,
    snapshot_date, market_cap, rank AS market_cap_rank, market_cap_category
FROM bars
JOIN tickers USING (symbol)
LEFT JOIN loads ON loads.ticker = tickers.ticker AND known_at <= event_timestamp
ORDER BY symbol, event_timestamp, known_at DESC, snapshot_date DESC, market_cap DESC, rank DESC
