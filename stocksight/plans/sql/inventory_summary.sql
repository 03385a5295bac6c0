SELECT count(DISTINCT product_id) AS skus, coalesce(sum(inventory_level), 0) AS total_units,
    count(*) FILTER (WHERE stock_status = 'Low') AS low, count(*) FILTER (WHERE stock_status = 'Excess') AS excess,
    count(*) FILTER (WHERE stock_status = 'Optimal') AS optimal, round(avg(safety_stock), 2) AS avg_safety_stock,
    coalesce(sum(inventory_level * price), 0) AS inventory_value
FROM fact_inventory
