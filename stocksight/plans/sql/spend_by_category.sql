SELECT category_name, round(sum(sales), 2) AS spend, count(*) AS lines, round(100.0 * avg(order_item_profit_ratio), 2) AS avg_profit_pct
FROM fact_orders GROUP BY 1 ORDER BY sum(sales) DESC, category_name ASC NULLS LAST LIMIT 10
