SELECT count(DISTINCT store_id) AS stores, count(DISTINCT product_id) AS skus, count(*) AS rows,
    count(*) FILTER (WHERE stock_status = 'Low') AS low, count(*) FILTER (WHERE stock_status = 'Excess') AS excess,
    count(*) FILTER (WHERE stock_status = 'Optimal') AS optimal,
    round(avg(CASE WHEN safety_stock IS NOT NULL AND safety_stock <> 0 THEN inventory_level / safety_stock END), 2) AS avg_health
FROM fact_inventory
