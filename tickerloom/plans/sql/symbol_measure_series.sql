-- Prices are summed as whole ticks, because DuckDB averages decimals as doubles.
WITH returns AS (
    SELECT symbol, trade_date, CAST(close * 10000::HUGEINT AS HUGEINT) AS ticks,
           close::DOUBLE / nullif(lag(close) OVER (ORDER BY trade_date), 0)::DOUBLE AS ratio
    FROM daily_bars
    WHERE symbol = (SELECT symbol FROM assets ORDER BY lower(symbol), symbol LIMIT 1)
), frames AS (
    SELECT symbol, trade_date,
           stddev_samp(CASE WHEN ratio > 0 THEN ln(ratio) END) OVER last_30 AS volatility,
           sum(ticks) OVER last_20 AS sum_20, count(ticks) OVER last_20 AS n_20,
           sum(ticks) OVER last_50 AS sum_50, count(ticks) OVER last_50 AS n_50
    FROM returns
    WINDOW last_20 AS (ORDER BY trade_date ROWS 19 PRECEDING),
           last_30 AS (ORDER BY trade_date ROWS 29 PRECEDING),
           last_50 AS (ORDER BY trade_date ROWS 49 PRECEDING)
)
SELECT symbol, trade_date,
       ((2 * sum_20 + sign(sum_20) * n_20) // (2 * n_20) * 0.0001)::DECIMAL(14, 4) AS sma_20,
       ((2 * sum_50 + sign(sum_50) * n_50) // (2 * n_50) * 0.0001)::DECIMAL(14, 4) AS sma_50,
       volatility::DECIMAL(12, 8) AS volatility_30,
       CASE WHEN sum_20 * n_50 > sum_50 * n_20 THEN 'haussiere' ELSE 'baissiere' END AS trend
FROM frames
