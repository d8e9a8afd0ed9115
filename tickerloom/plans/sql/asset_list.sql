SELECT row_number() OVER (ORDER BY lower(symbol), symbol) AS position,
       symbol, symbol || ' — ' || coalesce(name, '') AS label
FROM assets
