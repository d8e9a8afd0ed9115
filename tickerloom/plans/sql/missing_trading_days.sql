WITH bars AS (
    SELECT symbol, exchange, trade_date, 1 AS present
    FROM daily_bars JOIN assets USING (symbol)
    WHERE exchange <> ''
), grid AS (
    SELECT *, count(present) OVER (PARTITION BY symbol ORDER BY trade_date) AS bars_so_far,
           count(present) OVER (PARTITION BY symbol) AS all_bars
    FROM (SELECT DISTINCT symbol, exchange FROM bars)
    JOIN (SELECT DISTINCT exchange, trade_date FROM bars) USING (exchange)
    LEFT JOIN bars USING (symbol, exchange, trade_date)
)
SELECT symbol, exchange, min(trade_date) AS first_missing, max(trade_date) AS last_missing,
       count(*) AS missing_days, bars_so_far = all_bars AS still_open
FROM grid
WHERE present IS NULL AND bars_so_far > 0
GROUP BY symbol, exchange, bars_so_far, all_bars
