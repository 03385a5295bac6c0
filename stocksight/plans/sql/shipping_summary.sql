SELECT shipping_mode, count(*) AS lines, round(avg(days_for_shipping_real), 2) AS avg_real_days,
    round(avg(days_for_shipment_scheduled), 2) AS avg_scheduled_days, round(avg(actual_delay_days), 2) AS avg_delay_days,
    count(*) FILTER (WHERE late_delivery_risk = 1) AS late,
    round(100.0 * count(*) FILTER (WHERE late_delivery_risk = 1) / count(*), 1) AS late_pct
FROM fact_orders GROUP BY 1 ORDER BY lines DESC, 1
