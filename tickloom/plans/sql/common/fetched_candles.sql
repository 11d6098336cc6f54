-- The surviving candles of the last usable response per coin and day, without the time of loading.
-- uses: judged_responses
WITH latest AS (
    SELECT DISTINCT ON (snapshot_date, coin_id) * FROM judged_responses WHERE usable
    ORDER BY snapshot_date, coin_id, fetched_at DESC, response_id DESC
), surviving AS (
    SELECT snapshot_date, coin_id, unnest(elements[:kept]) AS candle FROM latest WHERE kept > 0
)
SELECT coalesce(ticker, upper(coin_id)) AS symbol,
    replace(strftime(epoch_ms(candle[1]::BIGINT), '%Y-%m-%dT%H:%M:%S.%f'), '.000000', '')
        AS candle_time,
    candle[2] AS open, candle[3] AS high, candle[4] AS low, candle[5] AS close, snapshot_date
FROM surviving LEFT JOIN coins USING (coin_id)
