WITH returns AS (
    SELECT *, CAST(close * 10000::HUGEINT AS HUGEINT) AS ticks,
           close::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE AS ratio
    FROM daily_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
), frames AS (
    SELECT *, stddev_samp(CASE WHEN ratio > 0 THEN ln(ratio) END) OVER last_30 AS volatility,
           sum(ticks) OVER last_20 AS sum_20, count(ticks) OVER last_20 AS n_20,
           sum(ticks) OVER last_50 AS sum_50, count(ticks) OVER last_50 AS n_50
    FROM returns
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY trade_date ROWS 19 PRECEDING),
           last_30 AS (PARTITION BY symbol ORDER BY trade_date ROWS 29 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY trade_date ROWS 49 PRECEDING)
)
SELECT symbol, name, trade_date, close, volume,
       ((2 * sum_20 + sign(sum_20) * n_20) // (2 * n_20) * 0.0001)::DECIMAL(14, 4) AS sma_20,
       ((2 * sum_50 + sign(sum_50) * n_50) // (2 * n_50) * 0.0001)::DECIMAL(14, 4) AS sma_50,
       volatility::DECIMAL(12, 8) AS volatility_30,
       first_value(CASE WHEN sum_20 * n_50 > sum_50 * n_20 THEN 'haussiere' ELSE 'baissiere' END)
           OVER (PARTITION BY symbol ORDER BY trade_date DESC) AS current_trend
FROM frames JOIN assets USING (symbol)
