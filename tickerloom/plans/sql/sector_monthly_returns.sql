WITH months AS (
    SELECT symbol, date_trunc('month', trade_date)::DATE AS month_start,
           arg_max(close, trade_date)::DOUBLE AS close
    FROM daily_bars
    WHERE close > 0
    GROUP BY 1, 2
), returns AS (
    SELECT months.month_start, sector, industry, months.close / before.close - 1 AS change,
           unnest(['industry', 'sector', 'all']) AS level
    FROM months JOIN months AS before USING (symbol) JOIN assets USING (symbol)
    WHERE type = 'EQUITY' AND months.month_start = before.month_start + INTERVAL 1 MONTH
)
SELECT month_start, level,
       coalesce(CASE WHEN level <> 'all' THEN sector END, '') AS sector,
       coalesce(CASE WHEN level = 'industry' THEN industry END, '') AS industry,
       count(*) AS asset_count, count(*) FILTER (change > 0) AS risers, avg(change) AS mean_return
FROM returns
GROUP BY 1, 2, 3, 4
