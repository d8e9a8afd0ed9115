WITH feed AS (
    SELECT link, coalesce(title, '') AS title,
           coalesce(metadata.type_evenement, '') AS type_evenement,
           coalesce(metadata.impact_attendu, '') AS impact_attendu
    FROM news
    WHERE metadata IS NOT NULL
), selected AS (
    SELECT 'both' AS selection, * FROM feed
    WHERE type_evenement IN ('politique', 'reglementaire') AND impact_attendu = 'baisse'
    UNION ALL
    SELECT 'types_only', * FROM feed WHERE type_evenement = 'technologique'
    UNION ALL
    SELECT 'impacts_only', * FROM feed WHERE impact_attendu IN ('hausse', '')
)
SELECT *, count(*) OVER (PARTITION BY selection) AS shown FROM selected
