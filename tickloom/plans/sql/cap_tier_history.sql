-- Runs of snapshots in one tier.
-- uses: snapshots
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY snapshot_date)
        - row_number() OVER (PARTITION BY ticker, market_cap_category ORDER BY snapshot_date) AS run
    FROM snapshots WHERE snapshot_date IS NOT NULL
), runs AS (
    SELECT ticker, market_cap_category, min(snapshot_date) AS valid_from, count(*) AS snapshots
    FROM numbered GROUP BY ticker, market_cap_category, run
)
SELECT ticker, valid_from, lead(valid_from) OVER history AS valid_to, market_cap_category,
    lag(market_cap_category) OVER history AS previous_category, snapshots
FROM runs
WINDOW history AS (PARTITION BY ticker ORDER BY valid_from)
