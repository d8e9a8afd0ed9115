WITH uses AS (
    SELECT 'quotes' AS table_name, symbol FROM quotes
    UNION ALL SELECT 'daily_bars', symbol FROM daily_bars
    UNION ALL SELECT 'vendor_bars', upper(symbol) FROM vendor_bars
    UNION ALL SELECT 'news', unnest(list_distinct(symboles_associes)) FROM news
)
SELECT table_name, symbol, count(*) AS orphan_rows
FROM uses
WHERE symbol NOT IN (SELECT symbol FROM assets)
GROUP BY ALL
