WITH quoted AS (
    SELECT symbol, ts::DATE AS trade_date, arg_max(close, ts) AS quote_close
    FROM quotes
    GROUP BY ALL
)
SELECT symbol, trade_date, quote_close, close AS daily_close,
       CASE WHEN daily_bars.symbol IS NULL THEN 'no_bar'
            WHEN quoted.symbol IS NULL THEN 'no_quotes'
            WHEN quote_close IS NULL OR close IS NULL THEN 'no_price'
            WHEN abs(quote_close - close) * 200 <= abs(close) THEN 'match'
            ELSE 'mismatch' END AS status
FROM quoted FULL JOIN daily_bars USING (symbol, trade_date)
WHERE trade_date IN (SELECT trade_date FROM quoted INTERSECT SELECT trade_date FROM daily_bars)
