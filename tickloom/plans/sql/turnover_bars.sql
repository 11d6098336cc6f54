-- Bars of 10,000 dollars of turnover.
-- uses: first_trades
WITH executed AS (
    SELECT *, (price_text::DECIMAL(28, 8) * 100000000)::HUGEINT
        * (quantity_text::DECIMAL(28, 8) * 100000000)::HUGEINT AS units
    FROM first_trades WHERE price_usd > 0 AND quantity > 0
), numbered AS (
    SELECT *, (sum(units) OVER (PARTITION BY symbol ORDER BY event_timestamp, seq) - units)
        // (10000 * 10000000000000000::HUGEINT) AS bar
    FROM executed
)
SELECT symbol, bar::BIGINT AS bar_no,
    min(event_timestamp) AS first_at, max(event_timestamp) AS last_at,
    first(price_usd ORDER BY event_timestamp, seq) AS open_price,
    last(price_usd ORDER BY event_timestamp, seq) AS close_price,
    min(price_usd) AS min_price, max(price_usd) AS max_price, count(*) AS trades,
    sum(units) / 1e16 AS turnover_usd
FROM numbered GROUP BY symbol, bar
