-- The finished bursts of each symbol's ticks.
-- uses: ticks
WITH marked AS (
    SELECT *, event_timestamp - INTERVAL 60 SECOND
        > lag(event_timestamp) OVER (PARTITION BY symbol ORDER BY event_timestamp, seq) AS starts
    FROM ticks
), numbered AS (
    SELECT *,
        count(*) FILTER (starts) OVER (PARTITION BY symbol ORDER BY event_timestamp, seq) AS burst
    FROM marked
)
SELECT symbol, min(event_timestamp) AS first_at, max(event_timestamp) AS last_at, count(*) AS ticks,
    first(price_usd ORDER BY event_timestamp, seq) AS open_price,
    last(price_usd ORDER BY event_timestamp, seq) AS close_price
FROM numbered GROUP BY symbol, burst
HAVING last_at + INTERVAL 70 SECOND <= (SELECT max(event_timestamp) FROM ticks)
