WITH bars AS (
    SELECT 'quotes' AS table_name, ts::DATE AS trade_date, * FROM quotes
    UNION ALL BY NAME
    SELECT 'daily_bars' AS table_name, * FROM daily_bars
), breaches AS (
    SELECT table_name, symbol, trade_date, unnest([
        CASE WHEN open + high + low + close IS NULL OR volume IS NULL THEN 'missing_value' END,
        CASE WHEN open <= 0 OR high <= 0 OR low <= 0 OR close <= 0 THEN 'non_positive_price' END,
        CASE WHEN high < low THEN 'high_below_low' END,
        CASE WHEN open > high OR close > high OR open < low OR close < low THEN 'outside_range' END,
        CASE WHEN volume < 0 THEN 'negative_volume' END
    ]) AS rule_name
    FROM bars
)
SELECT table_name, symbol, rule_name, count(*) AS bad_rows,
       min(trade_date) AS first_date, max(trade_date) AS last_date
FROM breaches
WHERE rule_name IS NOT NULL
GROUP BY ALL
