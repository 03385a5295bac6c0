SELECT actual_delay_days AS delay_days, count(*) AS lines FROM fact_orders
WHERE actual_delay_days BETWEEN -5 AND 10 GROUP BY 1 ORDER BY 1
