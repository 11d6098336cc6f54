-- One snapshot per ticker and day; unreadable days count as one day before all others.
-- uses: stage_markets, tickers
SELECT * EXCLUDE (symbol) FROM stage_markets JOIN tickers USING (symbol)
QUALIFY 1 = row_number() OVER (PARTITION BY ticker, snapshot_date ORDER BY
    ingested_at DESC, name DESC, price_usd DESC, market_cap DESC, volume_24h DESC,
    price_change DESC, rank DESC, fdv DESC)
