WITH linked AS (
    SELECT unnest(list_distinct(symboles_associes)) AS symbol, ingested_at::DATE AS news_date,
           metadata.impact_attendu AS impact
    FROM news
    WHERE metadata IS NOT NULL
), days AS (
    SELECT symbol, news_date, count(*) AS articles,
           count(*) FILTER (impact = 'hausse') AS bullish,
           count(*) FILTER (impact = 'baisse') AS bearish,
           count(*) FILTER (impact = 'neutre') AS neutral
    FROM linked
    GROUP BY ALL
)
SELECT *, (sum(bullish - bearish) OVER week)::BIGINT AS net_7d
FROM days
WINDOW week AS (PARTITION BY symbol ORDER BY news_date RANGE INTERVAL 6 DAY PRECEDING)
