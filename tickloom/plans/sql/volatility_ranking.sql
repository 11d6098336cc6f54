-- Symbols by the score of their last hour.
-- uses: build_volatility_mart
WITH latest AS (
    SELECT DISTINCT ON (symbol) symbol, window_hour, hourly_range_pct, composite_volatility_score
    FROM build_volatility_mart ORDER BY symbol, window_hour DESC
)
SELECT *, row_number() OVER (ORDER BY composite_volatility_score DESC, symbol) AS position
FROM latest
