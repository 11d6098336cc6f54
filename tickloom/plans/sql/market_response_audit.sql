-- Failed pages and missing coins per snapshot day.
-- uses: listings
WITH pages AS (
    SELECT snapshot_date, http_status IS NOT DISTINCT FROM 200 AS served,
        CASE WHEN served AND json_valid(body) THEN body END::JSON AS doc
    FROM market_responses
), outcomes AS (
    SELECT snapshot_date, count(*) AS responses, count(*) FILTER (NOT served) AS http_errors,
        count(*) FILTER (served AND json_type(doc) IS DISTINCT FROM 'ARRAY') AS bad_bodies,
        count(*) FILTER (json_type(doc) = 'ARRAY' AND json_array_length(doc) = 0) AS empty_pages
    FROM pages GROUP BY snapshot_date
), listed AS (
    SELECT snapshot_date, count(*) AS n, count(*) FILTER (numbers[1] <= 0) AS unpriced
    FROM listings GROUP BY snapshot_date
)
SELECT outcomes.*, coalesce(n, 0) AS listed_coins, coalesce(unpriced, 0) AS unpriced_coins,
    (SELECT count(*) FROM coins) - listed_coins AS missing_coins
FROM outcomes LEFT JOIN listed USING (snapshot_date)
