SELECT conv_id, turn,
    CASE
        WHEN regexp_matches(lower(text), 'inventory|stock|sku') THEN 'inventory'
        WHEN regexp_matches(lower(text), 'supplier|vendor|partner') THEN 'supplier'
        WHEN regexp_matches(lower(text), 'risk|alert|critical|danger') THEN 'risk'
        WHEN regexp_matches(lower(text), 'demand|forecast|sales|order') THEN 'forecast'
        WHEN regexp_matches(lower(text), 'delay|delivery|shipping|late|transit') THEN 'delivery'
        WHEN regexp_matches(lower(text), 'market|price|commodity|copper|steel|aluminum') THEN 'market'
        ELSE 'help' END AS intent
FROM conversations WHERE role = 'user'
