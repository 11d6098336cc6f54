-- One bar per symbol and minute.
-- uses: stage_bars
SELECT *, count(*) OVER (PARTITION BY symbol, event_timestamp) AS copies
FROM stage_bars
QUALIFY 1 = row_number() OVER (PARTITION BY symbol, event_timestamp ORDER BY
    record_count DESC, price_usd DESC, avg_price DESC, min_price DESC, max_price DESC,
    price_stddev DESC, open_price DESC, close_price DESC, window_start DESC, window_end DESC)
