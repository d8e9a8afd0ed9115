WITH frames AS (
    SELECT *, sum(volume) OVER before AS total, count(*) OVER before AS n
    FROM daily_bars
    WHERE volume >= 0
    WINDOW before AS (
        PARTITION BY symbol ORDER BY trade_date ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING
    )
)
SELECT symbol, trade_date, close, volume, total / 20 AS baseline, volume / baseline AS ratio
FROM frames
WHERE n = 20 AND total > 0 AND volume::HUGEINT * 20 > total * 3
