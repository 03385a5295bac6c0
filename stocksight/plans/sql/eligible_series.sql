SELECT order_date_only, category_name, order_region, order_item_quantity, n_rows FROM (
    SELECT *, count(*) OVER (PARTITION BY category_name, order_region) AS n_rows FROM demand
) WHERE n_rows >= 60
