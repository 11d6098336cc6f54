-- Tick messages per hour and outcome.
-- uses: judged_ticks
SELECT date_trunc('hour', received_at) AS received_hour, outcome,
    count(*) AS messages, min(seq) AS first_seq
FROM judged_ticks GROUP BY ALL
