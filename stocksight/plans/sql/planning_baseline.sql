, d AS (SELECT coalesce(round(avg(days_for_shipping_real), 2), 0) AS avg_ship_days, coalesce(round(100.0 * avg(late_delivery_risk), 2), 0) AS late_pct,
        coalesce(round(avg(actual_delay_days), 2), 0) AS avg_delay_days FROM fact_orders)
SELECT store_id, coalesce(round(avg(inventory_level), 2), 0) AS avg_level, coalesce(round(avg(safety_stock), 2), 0) AS avg_safety_stock,
    coalesce(round(avg(units_sold), 2), 0) AS avg_daily_sales, coalesce(round(avg(price), 2), 0) AS avg_price,
    coalesce(round(sum(inventory_level * price), 2), 0) AS total_value, count(DISTINCT product_id) AS skus,
    any_value(d.avg_ship_days) AS avg_ship_days, any_value(d.late_pct) AS late_pct, any_value(d.avg_delay_days) AS avg_delay_days
FROM fact_inventory, d GROUP BY store_id
