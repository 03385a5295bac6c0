SELECT weather_condition, round(avg(units_sold), 2) AS avg_sold, round(avg(inventory_level), 2) AS avg_level,
    round(avg(demand_forecast), 2) AS avg_forecast, round(avg(price), 2) AS avg_price, count(*) AS rows
FROM fact_inventory WHERE weather_condition IS NOT NULL GROUP BY 1 ORDER BY avg_sold DESC
