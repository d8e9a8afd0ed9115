WITH returns AS (
    SELECT symbol, exchange, trade_date, ln(close::DOUBLE / lag(close::DOUBLE) OVER series) AS own
    FROM daily_bars JOIN assets USING (symbol)
    WHERE close > 0 AND type = 'EQUITY' AND exchange <> ''
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
), against_market AS (
    SELECT *, avg(own) OVER (PARTITION BY exchange, trade_date) AS market
    FROM returns
    WHERE own IS NOT NULL
)
SELECT symbol, exchange, count(*) AS days,
       CASE WHEN var_pop(market) > 1e-30 THEN regr_slope(own, market) END AS beta,
       CASE WHEN least(var_pop(market), var_pop(own)) > 1e-30 THEN corr(own, market) END
           AS correlation
FROM against_market
GROUP BY 1, 2
HAVING days >= 30
