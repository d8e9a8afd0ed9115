WITH trends AS (
    SELECT *, CASE WHEN sum(close) OVER last_20 * count(close) OVER last_50
                      > sum(close) OVER last_50 * count(close) OVER last_20
                   THEN 'haussiere' ELSE 'baissiere' END AS trend,
           max(trade_date) OVER (PARTITION BY symbol) AS last_date
    FROM daily_bars
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY trade_date)
            - row_number() OVER (PARTITION BY symbol, trend ORDER BY trade_date) AS run
    FROM trends
)
SELECT symbol, trend, min(trade_date) AS start_date, max(trade_date) AS end_date,
       arg_min_null(close, trade_date) AS start_close, arg_max_null(close, trade_date) AS end_close,
       count(*) AS bars, bool_or(trade_date = last_date) AS is_current
FROM runs
GROUP BY symbol, trend, run
