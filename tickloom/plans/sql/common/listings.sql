-- The last listing of every tracked coin per snapshot day.
WITH pages AS (
    SELECT *, json_extract(CASE WHEN json_valid(body) THEN body END, '$[*]') AS elements
    FROM market_responses WHERE http_status = 200
), objects AS (
    SELECT *, unnest(elements) AS listing, generate_subscripts(elements, 1) AS place FROM pages
)
SELECT snapshot_date, coin_id,
    upper(coalesce(listing ->> 'symbol', '')) AS symbol,
    coalesce(listing ->> 'name', '') AS name,
    list_transform(
        json_extract_string(listing, ['current_price', 'market_cap', 'total_volume',
            'price_change_percentage_24h', 'market_cap_rank', 'fully_diluted_valuation']),
        lambda x: CASE
            WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(x AS DOUBLE))
            THEN try_cast(x AS DOUBLE) ELSE 0 END) AS numbers
FROM objects JOIN coins ON coin_id = (listing ->> 'id')
QUALIFY 1 = row_number() OVER (PARTITION BY snapshot_date, coin_id
    ORDER BY fetched_at DESC, response_id DESC, place DESC)
