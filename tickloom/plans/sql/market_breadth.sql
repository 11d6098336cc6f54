-- Rising and falling symbols per minute.
-- uses: minute_returns
WITH minutes AS (
    SELECT event_timestamp,
        count(*) FILTER (price_usd > earlier_price) AS advancers,
        count(*) FILTER (price_usd < earlier_price) AS decliners,
        count(*) FILTER (price_usd = earlier_price) AS unchanged,
        median(100 * (price_usd - earlier_price) / earlier_price) AS median_change_pct
    FROM minute_returns GROUP BY event_timestamp
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY event_timestamp)::BIGINT AS advance_decline_line
FROM minutes
