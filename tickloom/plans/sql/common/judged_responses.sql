-- Every candle response with its elements as numbers, which are good, and how many are kept.
WITH documents AS (
    SELECT *, CASE WHEN http_status = 200 AND json_valid(body) THEN body END::JSON AS doc
    FROM candle_responses
), parsed AS (
    SELECT * EXCLUDE (body, doc), coalesce(json_type(doc) = 'ARRAY', false) AS usable,
        list_transform(json_extract(doc, '$[*]'), lambda element:
            list_transform(json_extract_string(element, '$[*]'), lambda x: CASE
                WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE) END)) AS elements
    FROM documents
)
SELECT *,
    list_transform(elements, lambda e: coalesce(len(e) = 5 AND list_count(e) = 5
        AND e[1] = floor(e[1]) AND e[1] BETWEEN 0 AND 253402300799999, false)) AS good,
    coalesce(list_position(good, false) - 1, len(good), 0) AS kept
FROM parsed
