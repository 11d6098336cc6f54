-- Every line of the bar files that is not blank, with its numbers, its times and its outcome.
WITH lines AS (
    SELECT object_path, unnest(string_split(content, chr(10))) AS line FROM bar_files
), fields AS (
    SELECT object_path, CASE WHEN json_valid(line) THEN line END::JSON AS doc,
        ['price_usd', 'avg_price', 'min_price', 'max_price', 'price_stddev', 'open_price',
            'close_price', 'record_count', 'window_start', 'window_end', 'event_timestamp'] AS names
    FROM lines WHERE regexp_matches(line, '\S')
), spelled AS (
    SELECT *, list_transform(names, lambda name: json_extract_string(doc, name)) AS texts
    FROM fields
), typed AS (
    SELECT *,
        list_transform(texts[:8], lambda x, place: CASE
            WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(x AS DOUBLE)) AND (place < 8 OR try_cast(x AS DOUBLE) % 1 = 0)
            THEN try_cast(x AS DOUBLE) END) AS n,
        list_transform(texts[9:], lambda x: CASE
            WHEN regexp_full_match(x,
                '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
            THEN try_cast(x AS TIMESTAMPTZ) END) AS t
    FROM spelled
)
SELECT object_path, doc ->> 'symbol' AS symbol, n, t,
    CASE
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'bad_json'
        WHEN json_type(doc, '$.symbol') IS DISTINCT FROM 'VARCHAR' THEN 'bad_symbol'
        ELSE coalesce('bad_' || list_filter(names, lambda name, place:
            if(place <= 8, n[place] IS NULL, t[place - 8] IS NULL)
            AND (texts[place] IS NOT NULL OR name IN ('price_usd', 'event_timestamp'))
        )[1], 'loaded')
    END AS outcome
FROM typed
