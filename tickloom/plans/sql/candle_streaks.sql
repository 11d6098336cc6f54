-- Runs of three or more candles with one direction.
-- uses: candles
WITH numbered AS (
    SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY candle_time)
        - row_number() OVER (PARTITION BY ticker, candle_direction ORDER BY candle_time) AS run
    FROM candles
), streaks AS (
    SELECT ticker, min(candle_time) AS first_candle, max(candle_time) AS last_candle,
        candle_direction, count(*) AS candles,
        first(open ORDER BY candle_time) AS opening, last(close ORDER BY candle_time) AS closing
    FROM numbered GROUP BY ticker, candle_direction, run HAVING count(*) >= 3
)
SELECT * EXCLUDE (opening, closing), 100 * (closing - opening) / nullif(opening, 0) AS change_pct
FROM streaks
