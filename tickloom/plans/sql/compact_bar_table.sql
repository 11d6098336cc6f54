-- The winning bar of each symbol and minute.
-- uses: bars
SELECT * EXCLUDE (event_date) FROM bars
