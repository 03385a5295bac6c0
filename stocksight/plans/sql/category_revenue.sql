SELECT category, coalesce(sum(units_sold * price), 0) AS revenue, count(DISTINCT product_id) AS products
FROM fact_inventory GROUP BY 1 ORDER BY revenue DESC, 1
