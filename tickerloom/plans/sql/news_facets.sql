WITH labels AS (
    SELECT unnest(['type_evenement', 'impact_attendu']) AS facet,
           unnest([metadata.type_evenement, metadata.impact_attendu]) AS label
    FROM news
    WHERE metadata IS NOT NULL
), counts AS (
    SELECT facet, coalesce(label, '') AS facet_value, count(*) AS articles FROM labels GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY facet ORDER BY facet_value) AS position FROM counts
