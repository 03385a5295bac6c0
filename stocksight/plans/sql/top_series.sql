SELECT category_name, order_region, count(*) AS n_days FROM demand GROUP BY 1, 2 ORDER BY n_days DESC, 1, 2 LIMIT 5
