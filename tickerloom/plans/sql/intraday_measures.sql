-- Prices are summed as whole ticks, because DuckDB averages decimals as doubles.
WITH returns AS (
    SELECT symbol, ts, volume, CAST(close * 10000::HUGEINT AS HUGEINT) AS ticks,
           close::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE AS ratio
    FROM quotes
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
), frames AS (
    SELECT symbol, ts, CASE WHEN ratio > 0 THEN ln(ratio) END AS log_return,
           stddev_samp(CASE WHEN ratio > 0 THEN ln(ratio) END) OVER last_30 AS volatility,
           sum(ticks) OVER last_20 AS sum_20, count(ticks) OVER last_20 AS n_20,
           sum(ticks) OVER last_50 AS sum_50, count(ticks) OVER last_50 AS n_50,
           sum(volume) OVER last_20 // count(volume) OVER last_20 AS mean_volume
    FROM returns
    WINDOW last_20 AS (PARTITION BY symbol ORDER BY ts ROWS 19 PRECEDING),
           last_30 AS (PARTITION BY symbol ORDER BY ts ROWS 29 PRECEDING),
           last_50 AS (PARTITION BY symbol ORDER BY ts ROWS 49 PRECEDING)
)
SELECT symbol, ts,
       log_return::DECIMAL(12, 8) AS log_return,
       volatility::DECIMAL(12, 8) AS volatility_30,
       ((2 * sum_20 + sign(sum_20) * n_20) // (2 * n_20) * 0.0001)::DECIMAL(14, 4) AS sma_20,
       ((2 * sum_50 + sign(sum_50) * n_50) // (2 * n_50) * 0.0001)::DECIMAL(14, 4) AS sma_50,
       mean_volume::BIGINT AS volume_ma_20,
       CASE WHEN sum_20 * n_50 > sum_50 * n_20 THEN 'haussiere' ELSE 'baissiere' END AS trend
FROM frames
