-- The minute bars that the latest tick has closed.
-- uses: tick_bars
SELECT * FROM tick_bars
WHERE window_end + INTERVAL 10 SECOND <= (SELECT max(event_timestamp) FROM ticks)
