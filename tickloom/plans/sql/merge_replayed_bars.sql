-- The rebuilt bars, and the stored rows that none of them replaces.
-- uses: tick_bars
SELECT *, 'replaced' AS origin FROM tick_bars SEMI JOIN minute_bars USING (symbol, event_timestamp)
UNION ALL
SELECT *, 'inserted' FROM tick_bars ANTI JOIN minute_bars USING (symbol, event_timestamp)
UNION ALL
SELECT *, 'kept' FROM minute_bars ANTI JOIN tick_bars USING (symbol, event_timestamp)
