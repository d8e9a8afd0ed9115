WITH tracked AS (
    SELECT symbol, list_sort(list(DISTINCT asset_group)) AS asset_groups FROM universe GROUP BY 1
), daily AS (
    SELECT symbol, count(*) AS n, max(trade_date) AS last_trade_date FROM daily_bars GROUP BY 1
), quoted AS (
    SELECT symbol, count(*) AS n, max(ts) AS last_ts FROM quotes GROUP BY 1
)
SELECT symbol, asset_groups, symbol IN (SELECT symbol FROM assets) AS in_assets,
       coalesce(daily.n, 0) AS daily_rows, coalesce(quoted.n, 0) AS quote_rows,
       last_trade_date, last_ts,
       last_ts IS NULL OR last_ts < (SELECT max(ts) FROM quotes) - INTERVAL 24 HOUR AS stale
FROM tracked LEFT JOIN daily USING (symbol) LEFT JOIN quoted USING (symbol)
