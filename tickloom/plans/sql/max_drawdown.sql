-- Each symbol's deepest fall from a peak.
-- uses: bars
WITH falls AS (
    SELECT symbol, event_timestamp AS trough_at, price_usd AS trough_price,
        max(price_usd) OVER (PARTITION BY symbol ORDER BY event_timestamp) AS peak_price,
        100 * (peak_price - price_usd) / peak_price AS drawdown
    FROM bars
), worst AS (
    SELECT DISTINCT ON (symbol) * FROM falls WHERE drawdown > 0
    ORDER BY symbol, drawdown DESC, trough_at
)
SELECT symbol, coalesce(drawdown, 0) AS max_drawdown_pct,
    max(event_timestamp) FILTER (event_timestamp < trough_at AND price_usd = peak_price) AS peak_at,
    peak_price, trough_at, trough_price,
    min(event_timestamp) FILTER (event_timestamp > trough_at AND price_usd >= peak_price)
        AS recovered_at
FROM bars LEFT JOIN worst USING (symbol)
GROUP BY symbol, drawdown, peak_price, trough_at, trough_price
