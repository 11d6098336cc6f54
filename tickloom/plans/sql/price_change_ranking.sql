-- Tickers by their 24-hour change.
-- uses: latest_snapshots
SELECT ticker, name, snapshot_date, price_usd, price_change,
    row_number() OVER (ORDER BY price_change DESC, ticker) AS position
FROM latest_snapshots
