SELECT round(late, 2) AS late_pct, below_35, below_50, round(low, 2) AS low_pct, risky_regions,
    round(40 * late / 100 + 35 * below_50 / n + 25 * low / 100, 1) AS overall
FROM
    (SELECT 100.0 * avg(late_delivery_risk) AS late FROM fact_orders),
    (SELECT count(*) FILTER (WHERE supplier_overall_score < 35) AS below_35,
            count(*) FILTER (WHERE supplier_overall_score < 50) AS below_50, count(*) AS n FROM dim_suppliers),
    (SELECT 100.0 * avg(CASE WHEN stock_status = 'Low' THEN 1 ELSE 0 END) AS low FROM fact_inventory),
    (SELECT count(*) AS risky_regions FROM (
        SELECT order_region FROM fact_orders WHERE order_region IS NOT NULL GROUP BY 1 HAVING 100.0 * avg(late_delivery_risk) > 50))
