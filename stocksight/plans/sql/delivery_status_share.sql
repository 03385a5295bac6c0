SELECT delivery_status, count(*) AS count, round(100.0 * count(*) / sum(count(*)) OVER (), 2) AS pct
FROM fact_orders GROUP BY 1 ORDER BY count DESC
