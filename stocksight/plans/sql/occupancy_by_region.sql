SELECT region, store_id, round(avg(inventory_level), 2) AS avg_level, round(avg(safety_stock), 2) AS avg_safety_stock,
    count(DISTINCT product_id) AS products, count(*) FILTER (WHERE stock_status = 'Low') AS low,
    count(*) FILTER (WHERE stock_status = 'Excess') AS excess, count(*) FILTER (WHERE stock_status = 'Optimal') AS optimal
FROM fact_inventory GROUP BY 1, 2
