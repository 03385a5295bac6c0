SELECT shipping_mode, avg(delay_variance) AS avg_delay_variance FROM fact_orders GROUP BY 1
