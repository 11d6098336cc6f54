-- Feed messages per hour and outcome.
-- uses: judged_messages
SELECT date_trunc('hour', received_at) AS received_hour, outcome,
    count(*) AS messages, min(seq) AS first_seq
FROM judged_messages GROUP BY ALL
