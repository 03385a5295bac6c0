SELECT shipping_mode, count(*) AS lines, round(avg(actual_delay_days), 2) AS avg_delay_days,
    count(*) FILTER (WHERE late_delivery_risk = 1) AS late,
    round(100.0 * count(*) FILTER (WHERE late_delivery_risk = 1) / count(*), 1) AS late_pct, round(avg(sales), 2) AS avg_sales
FROM fact_orders GROUP BY 1 ORDER BY late_pct, 1
