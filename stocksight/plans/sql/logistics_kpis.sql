SELECT count(*) AS lines, round(avg(actual_delay_days), 2) AS avg_delay_days, round(100.0 * avg(late_delivery_risk), 2) AS late_pct,
    round(avg(days_for_shipping_real), 2) AS avg_real_days, round(avg(days_for_shipment_scheduled), 2) AS avg_scheduled_days,
    count(DISTINCT order_region) AS regions, count(DISTINCT order_country) AS countries
FROM fact_orders
