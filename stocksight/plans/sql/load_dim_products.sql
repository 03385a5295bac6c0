SELECT DISTINCT product_card_id AS product_id, product_name, category_name, product_price FROM fact_orders
