-- Correlations with the leader's returns at each lag.
-- uses: bars, minute_returns
WITH busiest AS (
    SELECT symbol FROM bars GROUP BY symbol
    ORDER BY sum(coalesce(record_count, 0)) DESC, symbol LIMIT 1
), led AS (
    SELECT *, unnest(range(-5, 6))::INT AS lag_minutes
    FROM minute_returns JOIN busiest USING (symbol)
)
SELECT own.symbol, lag_minutes, led.symbol AS leader, count(*) AS pairs,
    CASE WHEN count(DISTINCT own.log_return) > 1 AND count(DISTINCT led.log_return) > 1
        THEN corr(own.log_return, led.log_return) END AS correlation
FROM minute_returns AS own
JOIN led ON own.event_timestamp = led.event_timestamp + to_minutes(lag_minutes)
GROUP BY own.symbol, lag_minutes, led.symbol HAVING count(*) >= 30
