SELECT categorie, coalesce(source, '') AS source, count(*) AS articles,
       count(*) FILTER (metadata IS NULL) AS pending,
       min(ingested_at) FILTER (metadata IS NULL) AS oldest_pending,
       count(metadata) - count(*) FILTER (
           metadata.type_evenement IN ('politique', 'economique', 'technologique', 'reglementaire')
       ) AS bad_type,
       count(metadata) - count(*) FILTER (
           metadata.impact_attendu IN ('hausse', 'baisse', 'neutre')
       ) AS bad_impact,
       count(metadata) - count(metadata) FILTER (list_count(symboles_associes) > 0) AS unlinked
FROM news
GROUP BY 1, 2
