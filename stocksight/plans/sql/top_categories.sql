SELECT category_name, sum(order_item_quantity) AS quantity, sum(sales) AS sales
FROM fact_orders GROUP BY 1 ORDER BY quantity DESC, category_name ASC NULLS LAST LIMIT 10
