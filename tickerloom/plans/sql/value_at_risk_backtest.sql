WITH ratios AS (
    SELECT symbol, trade_date, row_number() OVER series AS bar_no,
           close::DOUBLE / nullif(lag(close) OVER series, 0)::DOUBLE AS ratio
    FROM daily_bars
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
), limits AS (
    SELECT symbol, trade_date, bar_no, -CASE WHEN ratio > 0 THEN ln(ratio) END AS loss,
           2.3263478740408408 * stddev_samp(CASE WHEN ratio > 0 THEN ln(ratio) END) OVER (
               PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING
           ) AS at_risk
    FROM ratios
)
SELECT coalesce(type, '') AS type, date_trunc('month', trade_date)::DATE AS month_start,
       count(*) AS days, count(*) FILTER (loss > at_risk) AS breaches,
       breaches / count(*) AS breach_rate, max(loss / at_risk) AS worst_loss_to_limit
FROM limits JOIN assets USING (symbol)
WHERE bar_no > 31 AND at_risk > 1e-15 AND loss IS NOT NULL
GROUP BY 1, 2
