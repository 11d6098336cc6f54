-- The biggest moves in the ranking by market cap over seven days.
-- uses: snapshots
WITH ranks AS (
    SELECT snapshot_date, ticker,
        row_number() OVER (PARTITION BY snapshot_date ORDER BY market_cap DESC, ticker) AS cap_rank
    FROM snapshots WHERE market_cap > 0
), moved AS (
    SELECT later.*, earlier.cap_rank AS earlier_rank, earlier.cap_rank - later.cap_rank AS places,
        if(places > 0, 'climber', 'faller') AS side
    FROM ranks AS later
    JOIN ranks AS earlier
        ON earlier.ticker = later.ticker AND earlier.snapshot_date = later.snapshot_date - 7
)
SELECT snapshot_date, side,
    row_number() OVER (PARTITION BY snapshot_date, side ORDER BY abs(places) DESC, ticker)::INT
        AS position,
    ticker, cap_rank, earlier_rank, places
FROM moved WHERE places <> 0
QUALIFY position <= 10
