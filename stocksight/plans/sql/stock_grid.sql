SELECT store_id, product_id, date, inventory_level, safety_stock, stock_status,
    round(CASE WHEN safety_stock IS NOT NULL AND safety_stock <> 0 THEN inventory_level / safety_stock END, 2) AS health
FROM fact_inventory ORDER BY store_id, product_id, date LIMIT 200
