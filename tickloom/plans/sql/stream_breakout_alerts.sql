-- The first tick of each closed minute to leave the range of the minute before, per direction.
-- uses: ticks
WITH priced AS (
    SELECT *, date_trunc('minute', event_timestamp) AS window_start FROM ticks WHERE price_usd > 0
), ranges AS (
    SELECT symbol, window_start + INTERVAL 1 MINUTE AS window_start,
        min(price_usd) AS prior_low, max(price_usd) AS prior_high
    FROM priced GROUP BY ALL
)
SELECT DISTINCT ON (symbol, window_start, direction) symbol, window_start,
    CASE WHEN price_usd > 1.005 * prior_high THEN 'up'
        WHEN price_usd < 0.995 * prior_low THEN 'down'
    END AS direction,
    seq, event_timestamp, price_usd, prior_low, prior_high
FROM priced JOIN ranges USING (symbol, window_start)
WHERE direction IS NOT NULL
    AND window_start + INTERVAL 70 SECOND <= (SELECT max(event_timestamp) FROM priced)
ORDER BY symbol, window_start, direction, event_timestamp, seq
