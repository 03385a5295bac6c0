SELECT seasonality, round(avg(units_sold), 2) AS avg_sold, round(avg(inventory_level), 2) AS avg_level,
    round(avg(demand_forecast), 2) AS avg_forecast
FROM fact_inventory GROUP BY 1
