WITH returns AS (
    SELECT *, CAST(close * 10000::HUGEINT AS HUGEINT) AS ticks, row_number() OVER backwards AS age,
           close::DOUBLE / nullif(lead(close) OVER backwards, 0)::DOUBLE AS ratio
    FROM daily_bars
    WINDOW backwards AS (PARTITION BY symbol ORDER BY trade_date DESC)
), frames AS (
    SELECT symbol, max(trade_date) AS trade_date, max(close) FILTER (age = 1) AS close,
           stddev_samp(CASE WHEN ratio > 0 THEN ln(ratio) END) FILTER (age <= 30) AS volatility,
           sum(ticks) FILTER (age <= 20) AS sum_20, count(ticks) FILTER (age <= 20) AS n_20,
           sum(ticks) FILTER (age <= 50) AS sum_50, count(ticks) FILTER (age <= 50) AS n_50
    FROM returns
    GROUP BY symbol
)
SELECT symbol, name, type, trade_date, close,
       ((2 * sum_20 + sign(sum_20) * n_20) // (2 * n_20) * 0.0001)::DECIMAL(14, 4) AS sma_20,
       ((2 * sum_50 + sign(sum_50) * n_50) // (2 * n_50) * 0.0001)::DECIMAL(14, 4) AS sma_50,
       volatility::DECIMAL(12, 8) AS volatility_30,
       CASE WHEN sum_20 * n_50 > sum_50 * n_20 THEN 'haussiere' ELSE 'baissiere' END AS trend
FROM frames JOIN assets USING (symbol)
