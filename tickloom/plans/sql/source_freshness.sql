-- The newest bar, snapshot and candle of every ticker.
-- uses: stage_bars, snapshots, stage_candles, tickers
WITH sightings AS (
    SELECT upper(ticker) AS ticker, true AS in_coins FROM coins
    UNION ALL BY NAME SELECT ticker, event_timestamp FROM stage_bars JOIN tickers USING (symbol)
    UNION ALL BY NAME SELECT ticker, snapshot_date FROM snapshots
    UNION ALL BY NAME SELECT ticker, candle_time FROM stage_candles JOIN tickers USING (symbol)
), newest AS (
    SELECT ticker, count(in_coins) > 0 AS listed, max(event_timestamp) AS last_bar_at,
        max(snapshot_date) AS last_snapshot_date, max(candle_time) AS last_candle_at
    FROM sightings GROUP BY ticker
)
SELECT *,
    (epoch_us(max(last_bar_at) OVER ()) - epoch_us(last_bar_at)) // 1000000 AS bar_lag_seconds,
    (max(last_snapshot_date) OVER () - last_snapshot_date)::INT AS snapshot_lag_days,
    (epoch_us(max(last_candle_at) OVER ()) - epoch_us(last_candle_at)) // 1000000
        AS candle_lag_seconds
FROM newest
