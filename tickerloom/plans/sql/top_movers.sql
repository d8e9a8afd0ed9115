WITH bars AS (
    SELECT symbol, trade_date, (close * 10000::HUGEINT)::HUGEINT AS ticks,
           lag(ticks) OVER (PARTITION BY symbol ORDER BY trade_date) AS previous
    FROM daily_bars
    WHERE close > 0
), moves AS (
    SELECT trade_date, coalesce(type, '') AS type, symbol, name, sign(ticks - previous) AS way,
           (abs(ticks - previous) * 200000000 + previous) // (2 * previous) AS size
    FROM bars JOIN assets USING (symbol)
)
SELECT trade_date, type, CASE WHEN way > 0 THEN 'gainer' ELSE 'loser' END AS side,
       (row_number() OVER board)::INTEGER AS position, symbol, name,
       (way * size * 0.00000001)::DECIMAL(24, 8) AS daily_return
FROM moves
WHERE size > 0
WINDOW board AS (PARTITION BY trade_date, type, way ORDER BY size DESC, symbol)
QUALIFY position <= 10
