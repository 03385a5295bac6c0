, pos AS (SELECT * FROM stock_positions QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY sku_id) = 1),
ds AS (
    SELECT c.id AS sku_id, i.store_id AS warehouse_id, avg(units_sold) AS dm, stddev_samp(units_sold) AS dsd
    FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE i.date BETWEEN '2026-06-01' AND '2026-06-30' GROUP BY 1, 2
),
prim AS (SELECT sku_id, min(supplier_id) AS supplier_id FROM sku_sourcing WHERE is_primary GROUP BY 1),
po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
lt AS (
    SELECT supplier_id, avg((epoch(actual_delivery_date) - epoch(created_at)) / 86400) AS lm,
        stddev_samp((epoch(actual_delivery_date) - epoch(created_at)) / 86400) AS lsd
    FROM po WHERE status = 'RECEIVED' AND actual_delivery_date IS NOT NULL AND created_at IS NOT NULL GROUP BY 1
),
j AS (
    SELECT p.sku_id, p.warehouse_id, coalesce(ds.dm, 10.0) AS d,
        CASE WHEN ds.dsd IS NULL THEN 0.15 * coalesce(ds.dm, 10.0) WHEN ds.dsd = 0 THEN 1.0 ELSE ds.dsd END AS sd,
        CASE WHEN lt.lm IS NULL OR lt.lm = 0 THEN 14.0 ELSE lt.lm END AS l,
        CASE WHEN lt.lsd IS NULL OR lt.lsd = 0 THEN 2.0 ELSE lt.lsd END AS sl,
        coalesce(p.safety_stock, 0) AS cur
    FROM pos p LEFT JOIN ds ON ds.sku_id = p.sku_id AND ds.warehouse_id = p.warehouse_id
    LEFT JOIN prim ON prim.sku_id = p.sku_id LEFT JOIN lt ON lt.supplier_id = prim.supplier_id
    WHERE p.is_active
),
o AS (SELECT *, round(greatest(0, 1.96 * sqrt(l * sd * sd + d * d * sl * sl)), 2) AS opt FROM j)
SELECT sku_id, warehouse_id, d AS avg_demand, sd AS demand_std, l AS lead_time_avg, sl AS lead_time_std, cur AS current_ss,
    opt AS optimal_ss, round(100.0 * (opt - cur) / greatest(cur, 1), 1) AS change_pct,
    abs(100.0 * (opt - cur) / greatest(cur, 1)) > 10 AS should_update
FROM o
