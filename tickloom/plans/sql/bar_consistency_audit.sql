-- Faults of the staged bars per symbol and day.
-- uses: stage_bars
WITH conflicts AS (
    SELECT symbol, event_timestamp, event_timestamp AS conflict
    FROM (SELECT DISTINCT * FROM stage_bars) GROUP BY ALL HAVING count(*) > 1
)
SELECT symbol, event_date, count(*) AS bars,
    count(*) - count(DISTINCT stage_bars) AS exact_repeats,
    count(DISTINCT conflict) AS conflicting_minutes,
    count(*) FILTER (least(open_price, close_price, avg_price) < min_price
        OR greatest(open_price, close_price, avg_price) > max_price) AS out_of_range,
    count(*) FILTER (window_end <> event_timestamp
        OR window_start <> event_timestamp - INTERVAL 1 MINUTE) AS bad_windows
FROM stage_bars LEFT JOIN conflicts USING (symbol, event_timestamp)
GROUP BY symbol, event_date
