WITH uses AS (
    SELECT 'assets' AS kind, symbol FROM assets
    UNION ALL SELECT 'quotes', symbol FROM quotes
    UNION ALL SELECT 'daily_bars', symbol FROM daily_bars
), requests AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) * count(*) OVER (PARTITION BY rename_to) AS rivals
    FROM (SELECT DISTINCT symbol, rename_to FROM universe WHERE rename_to IS NOT NULL)
), applied AS (
    FROM requests
    WHERE rivals = 1 AND length(rename_to) BETWEEN 1 AND 16
      AND symbol IN (SELECT symbol FROM assets) AND rename_to NOT IN (SELECT symbol FROM uses)
)
SELECT coalesce(rename_to, uses.symbol) AS symbol, applied.symbol AS former_symbol,
       count(*) FILTER (kind = 'assets') AS asset_rows,
       count(*) FILTER (kind = 'quotes') AS quote_rows,
       count(*) FILTER (kind = 'daily_bars') AS daily_rows
FROM uses LEFT JOIN applied ON applied.symbol = uses.symbol
GROUP BY 1, 2
