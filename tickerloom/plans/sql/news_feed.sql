SELECT coalesce(title, '') AS title, categorie,
       coalesce(metadata.type_evenement, '') AS type_evenement,
       coalesce(metadata.impact_attendu, '') AS impact_attendu,
       coalesce(metadata.localisation, '') AS localisation,
       coalesce(list_aggregate(symboles_associes, 'string_agg', ', '), '') AS symboles,
       link
FROM news
WHERE metadata IS NOT NULL
