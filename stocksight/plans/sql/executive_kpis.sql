SELECT
    (SELECT coalesce(sum(inventory_level * price), 0) FROM fact_inventory) AS inventory_value,
    (SELECT count(*) FROM fact_orders) AS order_lines,
    (SELECT round(100.0 * avg(CASE WHEN delivery_status = 'Shipping on time' THEN 1 ELSE 0 END), 2) FROM fact_orders) AS on_time_pct,
    (SELECT round(100.0 * avg(late_delivery_risk), 2) FROM fact_orders) AS late_pct,
    (SELECT count(*) FROM dim_suppliers) AS supplier_count,
    (SELECT round(avg(supplier_overall_score), 2) FROM dim_suppliers) AS avg_supplier_score,
    (SELECT category_name FROM demand GROUP BY category_name ORDER BY sum(order_item_quantity) DESC, category_name LIMIT 1) AS top_category,
    (SELECT coalesce(sum(order_item_quantity), 0) FROM demand) AS demand_units,
    (SELECT count(DISTINCT product_id) FROM fact_inventory) AS distinct_skus,
    (SELECT round(100.0 * avg(order_item_profit_ratio), 2) FROM fact_orders) AS avg_profit_ratio_pct
