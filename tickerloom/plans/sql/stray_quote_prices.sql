WITH neighboured AS (
    SELECT *, lag(close) OVER series AS prev_close, lead(close) OVER series AS next_close
    FROM quotes
    WHERE close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY ts)
), prices AS (
    SELECT symbol, ts, unnest(['open', 'high', 'low', 'close']) AS field,
           unnest([open, high, low, close]) AS price, prev_close, next_close
    FROM neighboured
)
SELECT *
FROM prices
WHERE (price > 1.2 * prev_close AND price > 1.2 * next_close)
   OR (price > 0 AND 1.2 * price < prev_close AND 1.2 * price < next_close)
