WITH trends AS (
    SELECT *, CASE WHEN sum(close) OVER last_20 * count(close) OVER last_50
                      > sum(close) OVER last_50 * count(close) OVER last_20
                   THEN 'haussiere' ELSE 'baissiere' END AS trend,
           lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
    FROM daily_bars
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)
), days AS (
    SELECT coalesce(exchange, '') AS exchange, trade_date, count(*) AS bars,
           count(*) FILTER (previous > 0 AND close > previous) AS advancing,
           count(*) FILTER (close > 0 AND close < previous) AS declining,
           count(*) FILTER (close > 0 AND close = previous) AS unchanged,
           count(*) FILTER (trend = 'haussiere') AS bullish
    FROM trends JOIN assets USING (symbol)
    GROUP BY 1, 2
)
SELECT *, (sum(advancing - declining) OVER so_far)::BIGINT AS ad_line
FROM days
WINDOW so_far AS (PARTITION BY exchange ORDER BY trade_date)
