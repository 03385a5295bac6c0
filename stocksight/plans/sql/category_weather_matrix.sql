SELECT category, weather_condition, round(avg(units_sold), 2) AS avg_sold, count(*) AS rows
FROM fact_inventory WHERE category IS NOT NULL AND weather_condition IS NOT NULL GROUP BY 1, 2
