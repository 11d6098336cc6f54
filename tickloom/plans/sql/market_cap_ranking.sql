-- The hundred largest tickers.
-- uses: latest_snapshots
SELECT row_number() OVER (ORDER BY market_cap DESC, ticker)::INT AS position,
    ticker, name, snapshot_date, price_usd, market_cap, market_cap_category
FROM latest_snapshots
QUALIFY position <= 100
