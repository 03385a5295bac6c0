SELECT order_date_only, sum(order_item_quantity) AS quantity FROM demand GROUP BY 1 ORDER BY 1 LIMIT 60
