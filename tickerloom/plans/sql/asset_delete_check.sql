SELECT *, quote_rows + daily_rows = 0 AS deleted
FROM (
    SELECT symbol, name,
           (SELECT count(*) FROM quotes WHERE quotes.symbol = assets.symbol) AS quote_rows,
           (SELECT count(*) FROM daily_bars WHERE daily_bars.symbol = assets.symbol) AS daily_rows
    FROM assets
    WHERE symbol NOT IN (SELECT symbol FROM universe)
)
