SELECT row_number() OVER (ORDER BY lower(type) NULLS FIRST, lower(symbol), symbol) AS position,
       symbol, name, type, close, ts
FROM assets
JOIN (FROM quotes QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY ts DESC) = 1)
    USING (symbol)
