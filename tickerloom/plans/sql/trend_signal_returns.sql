WITH trends AS (
    SELECT *, CASE WHEN sum(close) OVER last_20 * count(close) OVER last_50
                      > sum(close) OVER last_50 * count(close) OVER last_20
                   THEN 'haussiere' ELSE 'baissiere' END AS trend,
           lead(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS next_close
    FROM daily_bars
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)
)
SELECT coalesce(type, '') AS type, trend, count(*) AS signals,
       count(*) FILTER (next_close > close) AS rises,
       avg(next_close::DOUBLE / close::DOUBLE - 1) AS mean_next_return
FROM trends JOIN assets USING (symbol)
WHERE close > 0 AND next_close > 0
GROUP BY 1, 2
