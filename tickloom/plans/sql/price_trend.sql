-- Average prices over the default range.
-- uses: bars
SELECT symbol, event_timestamp, avg_price FROM bars
WHERE event_timestamp >= '2026-03-11 15:00:00+00' AND event_timestamp < '2026-03-12 07:00:00+00'
