-- Ticks behind the latest time seen before them, per symbol.
-- uses: ticks
WITH clocked AS (
    SELECT *, date_trunc('minute', event_timestamp) + INTERVAL 1 MINUTE AS minute_end,
        max(event_timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
            AS clock
    FROM ticks
)
SELECT symbol, count(*) AS ticks,
    count(*) FILTER (event_timestamp < clock) AS out_of_order,
    count(*) FILTER (minute_end + INTERVAL 10 SECOND <= clock) AS dropped_10s,
    count(*) FILTER (minute_end + INTERVAL 60 SECOND <= clock) AS dropped_60s,
    count(*) FILTER (minute_end + INTERVAL 600 SECOND <= clock) AS dropped_600s,
    greatest(max(epoch_ms(clock) - epoch_ms(event_timestamp)), 0) AS max_behind_ms
FROM clocked GROUP BY symbol
