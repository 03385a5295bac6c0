SELECT order_region, sum(order_item_quantity) AS quantity, round(100.0 * avg(late_delivery_risk), 2) AS late_pct
FROM fact_orders GROUP BY 1 ORDER BY quantity DESC, order_region ASC NULLS LAST
