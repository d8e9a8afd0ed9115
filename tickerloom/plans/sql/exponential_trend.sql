WITH RECURSIVE bars AS (
    SELECT symbol, trade_date, close::DOUBLE AS price, row_number() OVER series AS n,
           ln(close::DOUBLE / lag(close::DOUBLE) OVER series) ^ 2 AS squared
    FROM daily_bars
    WHERE close > 0
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
), smoothed AS (
    SELECT symbol, trade_date, n, price AS ema_20, price AS ema_50, squared AS variance
    FROM bars
    WHERE n = 1
    UNION ALL
    SELECT bars.symbol, bars.trade_date, bars.n,
           2 / 21 * price + 19 / 21 * ema_20, 2 / 51 * price + 49 / 51 * ema_50,
           coalesce(0.94 * variance + 0.06 * squared, squared)
    FROM smoothed JOIN bars ON bars.symbol = smoothed.symbol AND bars.n = smoothed.n + 1
)
SELECT symbol, trade_date, ema_20, ema_50, sqrt(variance) AS ewma_volatility FROM smoothed
