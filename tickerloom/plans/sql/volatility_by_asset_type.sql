WITH recent AS (
    SELECT symbol, close::DOUBLE / nullif(lead(close) OVER backwards, 0)::DOUBLE AS ratio
    FROM daily_bars
    WINDOW backwards AS (PARTITION BY symbol ORDER BY trade_date DESC)
    QUALIFY row_number() OVER backwards <= 30
), latest AS (
    SELECT symbol, stddev_samp(ln(ratio)) AS volatility FROM recent WHERE ratio > 0 GROUP BY 1
)
SELECT coalesce(type, '') AS type, count(*) AS asset_count, avg(volatility) AS mean_volatility,
       median(volatility) AS median_volatility, max(volatility) AS max_volatility
FROM latest JOIN assets USING (symbol)
WHERE volatility IS NOT NULL
GROUP BY 1
