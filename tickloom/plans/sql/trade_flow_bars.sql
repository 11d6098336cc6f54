-- Volume and order flow per symbol and minute.
-- uses: first_trades
SELECT symbol, date_trunc('minute', event_timestamp) AS window_start, count(*) AS trades,
    sum(quantity) AS volume, sum(price_usd * quantity) AS turnover_usd,
    turnover_usd / volume AS vwap,
    coalesce(sum(quantity) FILTER (NOT seller), 0) AS buy_volume,
    coalesce(sum(quantity) FILTER (seller), 0) AS sell_volume
FROM first_trades WHERE price_usd > 0 AND quantity > 0
GROUP BY symbol, window_start
