WITH linked AS (
    SELECT *, count(*) OVER (PARTITION BY symbol) AS total
    FROM (SELECT link, ingested_at, unnest(list_distinct(symboles_associes)) AS symbol FROM news)
)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS articles,
       max(a.ingested_at) AS last_seen, articles / (max(a.total + b.total) - articles) AS overlap
FROM linked AS a JOIN linked AS b ON a.link = b.link AND a.symbol < b.symbol
GROUP BY 1, 2
HAVING articles >= 2
