WITH moves AS (
    SELECT symbol, trade_date,
           ln(close::DOUBLE / lag(close::DOUBLE) OVER (PARTITION BY symbol ORDER BY trade_date)) AS r
    FROM daily_bars
    WHERE close > 0
), returns AS (
    SELECT symbol, trade_date, r - avg(r) OVER (PARTITION BY trade_date) AS excess,
           row_number() OVER (PARTITION BY symbol ORDER BY trade_date) AS day_no
    FROM moves
    WHERE r IS NOT NULL
), linked AS (
    SELECT link, unnest(list_distinct(symboles_associes)) AS symbol, ingested_at::DATE AS news_date,
           metadata.impact_attendu AS impact_attendu
    FROM news
    WHERE metadata.impact_attendu IN ('hausse', 'baisse', 'neutre')
), anchored AS (
    SELECT link, symbol, impact_attendu, min(day_no) AS day_zero
    FROM linked JOIN returns USING (symbol)
    WHERE trade_date - news_date BETWEEN 0 AND 7
    GROUP BY 1, 2, 3
)
SELECT impact_attendu, (day_no - day_zero)::INTEGER AS day_offset, count(*) AS calls,
       avg(excess) AS mean_excess_return
FROM anchored JOIN returns USING (symbol)
WHERE abs(day_no - day_zero) <= 3
GROUP BY 1, 2
