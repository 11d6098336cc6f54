-- Every tick message with its fields and its outcome.
WITH fields AS (
    SELECT seq, received_at, CASE WHEN json_valid(body) THEN body END::JSON AS doc,
        doc ->> 'price_usd' AS price_text, doc ->> 'event_timestamp' AS time_text
    FROM tick_messages
)
SELECT seq, received_at, doc ->> 'symbol' AS symbol,
    CASE WHEN regexp_full_match(price_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN try_cast(price_text AS DOUBLE) END AS price_usd,
    CASE WHEN regexp_full_match(time_text,
            '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
        THEN date_trunc('millisecond', try_cast(time_text AS TIMESTAMPTZ)) END AS event_timestamp,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.symbol') IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
        WHEN isfinite(price_usd) IS NOT TRUE THEN 'bad_price_usd'
        WHEN event_timestamp IS NULL THEN 'bad_event_timestamp'
        ELSE 'accepted'
    END AS outcome
FROM fields
