, customers AS (
    SELECT row_number() OVER (ORDER BY first_id) AS customer_id, customer_segment, customer_city, customer_state, customer_country
    FROM (SELECT customer_segment, customer_city, customer_state, customer_country, min(order_item_id) AS first_id
          FROM orders_dedup GROUP BY ALL)
)
SELECT f.*, c.customer_id AS order_customer_id
FROM fact_orders f LEFT JOIN customers c
  ON f.customer_segment IS NOT DISTINCT FROM c.customer_segment AND f.customer_city IS NOT DISTINCT FROM c.customer_city
 AND f.customer_state IS NOT DISTINCT FROM c.customer_state AND f.customer_country IS NOT DISTINCT FROM c.customer_country
