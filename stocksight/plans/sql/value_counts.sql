SELECT CAST(weather_condition AS VARCHAR) AS value, count(*) AS count FROM fact_inventory
WHERE weather_condition IS NOT NULL GROUP BY 1 ORDER BY count DESC, value
