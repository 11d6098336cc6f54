-- Ticks that are not positive or far from the median of their neighbourhood.
-- uses: ticks
SELECT seq, symbol, event_timestamp, price_usd,
    median(price_usd) OVER (PARTITION BY symbol ORDER BY event_timestamp, seq
        ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING) AS local_median,
    CASE WHEN price_usd <= 0 THEN 'not_positive'
        WHEN abs(price_usd - local_median) > 0.03 * local_median THEN 'far_from_median'
    END AS reason
FROM ticks
QUALIFY reason IS NOT NULL
