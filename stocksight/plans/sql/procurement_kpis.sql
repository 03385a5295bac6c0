SELECT
    (SELECT coalesce(sum(spend), 0) FROM (
        SELECT round(sum(sales), 2) AS spend FROM fact_orders GROUP BY category_name ORDER BY sum(sales) DESC, category_name ASC NULLS LAST LIMIT 10)) AS total_spend,
    (SELECT sum(lines) FROM (SELECT count(*) AS lines FROM fact_orders GROUP BY shipping_mode)) AS total_lines,
    (SELECT round(avg(100 - late_pct), 2) FROM (
        SELECT round(100.0 * count(*) FILTER (WHERE late_delivery_risk = 1) / count(*), 1) AS late_pct FROM fact_orders GROUP BY shipping_mode)) AS on_time_rate,
    (SELECT round(avg(d), 2) FROM (SELECT round(avg(actual_delay_days), 2) AS d FROM fact_orders GROUP BY shipping_mode)) AS avg_delay_days
