WITH bars AS (
    SELECT symbol, trade_date, (close * 10000::HUGEINT)::BIGINT AS ticks
    FROM daily_bars
    WHERE close > 0
), peaks AS (
    SELECT *, max(ticks) OVER (PARTITION BY symbol ORDER BY trade_date) AS peak FROM bars
), worst AS (
    SELECT symbol, peak, (peak - ticks) / peak AS max_drawdown,
           CASE WHEN ticks < peak THEN trade_date END AS trough_date
    FROM peaks
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, trade_date) = 1
)
SELECT symbol, max_drawdown,
       min(trade_date) FILTER (ticks = peak AND trade_date < trough_date) AS peak_date,
       trough_date,
       min(trade_date) FILTER (ticks >= peak AND trade_date > trough_date) AS recovery_date
FROM worst JOIN bars USING (symbol)
GROUP BY ALL
