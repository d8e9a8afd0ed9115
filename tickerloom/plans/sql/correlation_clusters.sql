WITH RECURSIVE returns AS (
    SELECT symbol, exchange, industry, trade_date,
           ln(close::DOUBLE / lag(close::DOUBLE) OVER series) AS change
    FROM daily_bars JOIN assets USING (symbol)
    WHERE close > 0 AND exchange <> '' AND industry <> ''
    WINDOW series AS (PARTITION BY symbol ORDER BY trade_date)
    QUALIFY change IS NOT NULL
), pairs AS (
    SELECT own.symbol, other.symbol AS peer, count(*) AS common_days,
           round(corr(own.change, other.change), 6) AS pearson
    FROM returns AS own JOIN returns AS other USING (exchange, industry, trade_date)
    WHERE own.symbol <> other.symbol
    GROUP BY 1, 2
    HAVING common_days >= 30 AND least(var_pop(own.change), var_pop(other.change)) > 1e-30
), reached AS (
    SELECT symbol, symbol AS member FROM assets
    UNION
    SELECT reached.symbol, peer
    FROM reached JOIN pairs ON pairs.symbol = member AND pearson >= 0.7
), clusters AS (
    SELECT symbol, min(member) AS cluster_id, count(*) AS cluster_size FROM reached GROUP BY 1
)
FROM clusters
