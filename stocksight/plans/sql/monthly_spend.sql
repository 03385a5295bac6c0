SELECT order_month, order_quarter, round(sum(sales), 2) AS spend, round(sum(order_profit_per_order), 2) AS profit, count(*) AS lines
FROM fact_orders WHERE order_month IS NOT NULL GROUP BY 1, 2 ORDER BY 1
