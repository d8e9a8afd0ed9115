WITH linked AS (
    SELECT link, unnest(list_distinct(symboles_associes)) AS symbol, ingested_at::DATE AS news_date,
           coalesce(metadata.type_evenement, '') AS type_evenement,
           metadata.impact_attendu AS impact_attendu
    FROM news
    WHERE metadata.impact_attendu IN ('hausse', 'baisse')
), moves AS (
    SELECT link, symbol, type_evenement, impact_attendu,
           arg_min(close::DOUBLE, trade_date) FILTER (trade_date > news_date)
               / arg_max(close::DOUBLE, trade_date) FILTER (trade_date < news_date) - 1 AS change
    FROM linked JOIN daily_bars USING (symbol)
    WHERE close > 0 AND abs(trade_date - news_date) <= 7
    GROUP BY 1, 2, 3, 4
)
SELECT type_evenement, impact_attendu, count(*) AS calls,
       count(*) FILTER (if(impact_attendu = 'hausse', change > 0, change < 0)) AS hits,
       hits / calls AS hit_rate, avg(change) AS mean_move
FROM moves
WHERE change IS NOT NULL
GROUP BY 1, 2
