WITH linked AS (
    SELECT link, unnest(list_distinct(symboles_associes)) AS symbol, ingested_at AS came_in,
           metadata.impact_attendu AS impact_attendu
    FROM news
    WHERE metadata IS NOT NULL
)
SELECT link, linked.symbol, impact_attendu,
       max(ts) FILTER (ts <= came_in) AS before_ts,
       arg_max(close, ts) FILTER (ts <= came_in) AS before_close,
       max(ts) FILTER (ts > came_in) AS after_ts,
       arg_max(close, ts) FILTER (ts > came_in) AS after_close,
       (after_close - before_close)::DOUBLE / before_close::DOUBLE AS reaction
FROM linked
LEFT JOIN quotes
    ON quotes.symbol = linked.symbol AND close > 0 AND ts <= came_in + INTERVAL 60 MINUTE
GROUP BY 1, 2, 3
