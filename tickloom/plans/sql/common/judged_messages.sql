-- Every feed message with its fields and its outcome.
WITH documents AS (
    SELECT seq, received_at, CASE WHEN json_valid(body) THEN body END::JSON AS doc
    FROM trade_messages
), fields AS (
    SELECT *,
        doc ->> '$.data.s' AS s, doc ->> '$.data.p' AS p, doc ->> '$.data.q' AS q,
        doc ->> '$.data.t' AS id_text, doc ->> '$.data.T' AS time_text,
        list_transform([p, q, id_text, time_text], lambda x:
            CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE) END) AS numbers
    FROM documents
)
SELECT seq, received_at, pair, coin_id AS symbol, p AS price_text, q AS quantity_text,
    numbers[1] AS price_usd,
    numbers[2] AS quantity,
    CASE WHEN numbers[3] = floor(numbers[3]) THEN try_cast(id_text AS BIGINT) END AS trade_id,
    CASE WHEN numbers[4] = floor(numbers[4]) AND numbers[4] BETWEEN 0 AND 253402300799999
        THEN numbers[4]::BIGINT END AS trade_ms,
    CASE WHEN json_type(doc, '$.data.m') = 'BOOLEAN'
        THEN (doc ->> '$.data.m') = 'true' END AS seller,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN coalesce(s, '') = '' OR coalesce(p, '') = '' THEN 'missing_field'
        WHEN pair IS NULL THEN 'unknown_pair'
        WHEN price_usd IS NULL THEN 'bad_price'
        WHEN time_text IS NOT NULL AND trade_ms IS NULL THEN 'bad_time'
        WHEN coalesce(trade_ms, 0) = 0 THEN 'time_defaulted'
        ELSE 'accepted'
    END AS outcome
FROM fields
LEFT JOIN coin_pairs ON pair = CASE WHEN json_type(doc, '$.data.s') = 'VARCHAR' THEN s END
