-- The well-formed ticks.
-- uses: judged_ticks
SELECT seq, symbol, price_usd, event_timestamp FROM judged_ticks WHERE outcome = 'accepted'
