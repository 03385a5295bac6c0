SELECT product_id, date, store_id, inventory_level, units_sold FROM fact_inventory
WHERE product_id = (SELECT product_id FROM fact_inventory GROUP BY 1 ORDER BY count(*) DESC, product_id LIMIT 1)
ORDER BY date, store_id
