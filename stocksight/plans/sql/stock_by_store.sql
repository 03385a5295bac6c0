SELECT store_id, count(DISTINCT product_id) AS skus, sum(inventory_level) AS total_level,
    round(avg(inventory_level), 0) AS avg_level,
    round(avg(CASE WHEN safety_stock IS NOT NULL AND safety_stock <> 0 THEN inventory_level / safety_stock END), 2) AS health,
    count(*) FILTER (WHERE stock_status = 'Low') AS low, count(*) FILTER (WHERE stock_status = 'Excess') AS excess,
    count(*) FILTER (WHERE stock_status = 'Optimal') AS optimal
FROM fact_inventory GROUP BY 1
