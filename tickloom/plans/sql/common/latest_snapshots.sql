-- The newest snapshot of every ticker.
-- uses: snapshots
SELECT DISTINCT ON (ticker) * FROM snapshots ORDER BY ticker, snapshot_date DESC
