SELECT order_date_only, category_name, order_region,
    row_number() OVER (PARTITION BY category_name, order_region ORDER BY order_date_only) - 1 AS row_index,
    CAST(order_date_only - (SELECT min(order_date_only) FROM demand) AS BIGINT) AS day_index
FROM demand
