SELECT product_id, category, region, round(avg(inventory_level), 2) AS avg_level,
    round(avg(safety_stock), 2) AS avg_safety_stock, round(avg(units_sold), 2) AS avg_sold, count(*) AS low_days
FROM fact_inventory WHERE stock_status = 'Low'
GROUP BY 1, 2, 3 ORDER BY avg_level, 1, 2, 3 LIMIT 20
