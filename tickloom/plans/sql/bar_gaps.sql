-- Runs of minutes missing between a symbol's bars.
-- uses: stage_bars
WITH seen AS (
    SELECT DISTINCT symbol, date_trunc('minute', event_timestamp) AS minute FROM stage_bars
), steps AS (
    SELECT symbol,
        lag(minute) OVER (PARTITION BY symbol ORDER BY minute) + INTERVAL 1 MINUTE AS first_missing,
        minute - INTERVAL 1 MINUTE AS last_missing
    FROM seen
), missing AS (
    SELECT *, unnest(generate_series(first_missing, last_missing, INTERVAL 1 MINUTE)) AS minute
    FROM steps WHERE first_missing <= last_missing
)
SELECT symbol, first_missing, last_missing, count(*) AS missing_minutes,
    count(*) FILTER (minute NOT IN (SELECT minute FROM seen)) AS outage_minutes
FROM missing GROUP BY symbol, first_missing, last_missing
