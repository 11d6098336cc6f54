-- The outcome of every candle response.
-- uses: judged_responses
SELECT response_id, coin_id, snapshot_date,
    CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error' WHEN NOT usable THEN 'bad_body'
        WHEN len(good) = 0 THEN 'empty' WHEN kept < len(good) THEN 'cut_short' ELSE 'complete'
    END AS outcome,
    kept,
    coalesce(len(good) - kept, 0) AS rejected,
    coalesce(len(list_filter(good, lambda is_good: is_good)) - kept, 0) AS good_lost
FROM judged_responses
