SELECT 'supplier' AS risk, round(100.0 * avg(CASE WHEN supplier_overall_score < 50 THEN 1 ELSE 0 END), 1) AS probability,
    round(avg(CASE WHEN supplier_overall_score < 50 THEN 100 - supplier_overall_score END), 1) AS impact
FROM dim_suppliers
UNION ALL
SELECT 'delivery', round(100.0 * avg(late_delivery_risk), 1), round(10 * avg(actual_delay_days), 1) FROM fact_orders
UNION ALL
SELECT 'inventory', round(100.0 * avg(CASE WHEN stock_status = 'Low' THEN 1 ELSE 0 END), 1),
    round(avg(CASE WHEN stock_status = 'Low' THEN 80.0 ELSE 20.0 END), 1)
FROM fact_inventory
