-- The well-formed trades.
-- uses: judged_messages
SELECT *,
    CASE WHEN trade_ms > 0 THEN epoch_ms(trade_ms)::TIMESTAMPTZ ELSE received_at END
        AS event_timestamp
FROM judged_messages
WHERE outcome IN ('accepted', 'time_defaulted')
