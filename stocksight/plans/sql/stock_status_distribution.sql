SELECT stock_status, count(*) AS rows, sum(inventory_level) AS units FROM fact_inventory GROUP BY 1 ORDER BY rows DESC, 1
