-- The lines of the bar files in which every field is of its kind.
-- uses: judged_lines
SELECT symbol, n[1] AS price_usd, n[2] AS avg_price, n[3] AS min_price,
    n[4] AS max_price, n[5] AS price_stddev, n[6] AS open_price, n[7] AS close_price,
    n[8]::BIGINT AS record_count, t[1] AS window_start, t[2] AS window_end, t[3] AS event_timestamp
FROM judged_lines WHERE outcome = 'loaded'
