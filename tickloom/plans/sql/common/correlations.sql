-- Uncentered correlations of five-minute returns between all qualifying symbols.
-- uses: minute_returns
WITH moves AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_timestamp) AS period,
        sum(log_return) AS move, count(*) AS n
    FROM minute_returns GROUP BY ALL
), qualifying AS (
    SELECT symbol, sum(move * move) AS square
    FROM moves GROUP BY symbol HAVING sum(n) >= 30 AND max(abs(move)) > 1e-12
), products AS (
    SELECT a.symbol, b.symbol AS peer, sum(a.move * b.move) AS product
    FROM moves AS a JOIN moves AS b USING (period) GROUP BY ALL
)
SELECT a.symbol, b.symbol AS peer, coalesce(product, 0) / sqrt(a.square * b.square) AS correlation
FROM qualifying AS a
CROSS JOIN qualifying AS b
LEFT JOIN products ON products.symbol = a.symbol AND products.peer = b.symbol
