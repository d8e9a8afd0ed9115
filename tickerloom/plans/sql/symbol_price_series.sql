SELECT row_number() OVER (ORDER BY trade_date) AS position, symbol, trade_date, close, volume
FROM daily_bars
WHERE symbol = (SELECT symbol FROM assets ORDER BY lower(symbol), symbol LIMIT 1)
