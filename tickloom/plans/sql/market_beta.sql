-- Each symbol's regression on the mean return of all symbols.
-- uses: minute_returns
WITH paired AS (
    SELECT symbol, log_return AS y, avg(log_return) OVER (PARTITION BY event_timestamp) AS x
    FROM minute_returns
), fits AS (
    SELECT symbol, count(*) AS return_count,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS beta,
        CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation
    FROM paired GROUP BY symbol HAVING count(*) >= 30
)
SELECT fits.*, 100 * stddev_pop(y - beta * x) AS residual_vol_pct
FROM fits JOIN paired USING (symbol) GROUP BY ALL
