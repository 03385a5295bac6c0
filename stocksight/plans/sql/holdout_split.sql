SELECT order_date_only, category_name, order_region,
    order_date_only <= (SELECT max(order_date_only) FROM demand) - INTERVAL 7 DAYS AS is_train
FROM demand
