SELECT row_number() OVER (ORDER BY first_id) AS customer_id, customer_segment, customer_city, customer_state, customer_country
FROM (
    SELECT customer_segment, customer_city, customer_state, customer_country, min(order_item_id) AS first_id
    FROM orders_dedup GROUP BY ALL
)
