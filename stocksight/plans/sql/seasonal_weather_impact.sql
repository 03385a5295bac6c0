SELECT seasonality, weather_condition, round(avg(units_sold), 2) AS avg_sold, round(avg(inventory_level), 2) AS avg_level, count(*) AS rows
FROM fact_inventory WHERE seasonality IS NOT NULL AND weather_condition IS NOT NULL GROUP BY 1, 2
