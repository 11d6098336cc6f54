-- Daily volatility from returns and from ranges.
-- uses: bars, minute_returns
SELECT symbol, event_date, count(log_return) AS return_count,
    100 * sqrt(sum(log_return ^ 2)) AS realized_vol_pct,
    100 * sqrt(sum(if(log_return >= 0, 0, log_return ^ 2))) AS downside_vol_pct,
    100 * sqrt(sum(CASE WHEN 0 < min_price AND min_price <= max_price
        THEN ln(max_price / min_price) ^ 2 / (4 * ln(2)) END)) AS range_vol_pct
FROM bars LEFT JOIN minute_returns USING (symbol, event_timestamp)
GROUP BY symbol, event_date
