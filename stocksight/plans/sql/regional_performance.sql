SELECT order_region, order_country, count(*) AS lines, round(avg(actual_delay_days), 2) AS avg_delay_days,
    round(100.0 * avg(late_delivery_risk), 1) AS late_pct
FROM fact_orders GROUP BY 1, 2 ORDER BY lines DESC, order_region ASC NULLS LAST, order_country ASC NULLS LAST LIMIT 15
