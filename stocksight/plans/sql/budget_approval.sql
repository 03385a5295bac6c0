,  pos AS (SELECT * FROM stock_positions QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY sku_id) = 1),
fc AS (
    SELECT sku_id, CAST(predicted AS DOUBLE) AS demand FROM demand_forecasts WHERE date = DATE '2026-07-02'
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY created_at DESC, model_version DESC) = 1
),
prim AS (
    SELECT s.sku_id, min(s.supplier_id) AS supplier_id FROM sku_sourcing s JOIN supplier_master m ON m.id = s.supplier_id
    WHERE s.is_primary GROUP BY 1
),
nj AS (
    SELECT p.sku_id, p.warehouse_id, coalesce(CAST(c.unit_cost AS DOUBLE), 0) AS unit_cost, p.quantity_on_hand + p.quantity_in_transit AS eff,
        p.reorder_point, p.safety_stock, f.demand,
        CASE WHEN m.lead_time_days IS NULL OR m.lead_time_days = 0 THEN 14.0 ELSE CAST(m.lead_time_days AS DOUBLE) END AS lead, pr.supplier_id
    FROM pos p JOIN sku_catalog c ON c.id = p.sku_id LEFT JOIN fc f ON f.sku_id = p.sku_id
    LEFT JOIN prim pr ON pr.sku_id = p.sku_id LEFT JOIN supplier_master m ON m.id = pr.supplier_id
    WHERE p.is_active AND p.quantity_on_hand + p.quantity_in_transit < p.reorder_point
),
needs AS (
    SELECT sku_id, warehouse_id, unit_cost, supplier_id, round(reorder_point - eff, 2) AS shortfall,
        round(greatest(reorder_point - eff + coalesce(safety_stock, 0), CASE WHEN demand IS NULL OR demand = 0 THEN 10.0 ELSE demand END * lead), 0) AS rec,
        CASE WHEN eff / greatest(coalesce(demand, 10.0), 1.0) < lead THEN 'critical' ELSE 'normal' END AS urgency
    FROM nj
),
cands AS (
    SELECT n.sku_id, n.warehouse_id AS dst, d.warehouse_id AS src, d.quantity_on_hand - d.reorder_point - d.safety_stock AS surplus, n.shortfall, n.unit_cost
    FROM needs n JOIN pos d ON d.sku_id = n.sku_id AND d.warehouse_id <> n.warehouse_id
    WHERE n.shortfall > 0 AND d.quantity_on_hand - d.reorder_point - d.safety_stock > 0
),
best AS (SELECT * FROM cands QUALIFY row_number() OVER (PARTITION BY sku_id, dst ORDER BY surplus DESC, src) = 1),
transfers AS (
    SELECT sku_id, src AS src_warehouse_id, dst AS dst_warehouse_id, round(least(surplus, shortfall), 0) AS transfer_qty, unit_cost,
        round(least(surplus, shortfall) * coalesce(unit_cost, 0), 2) AS total_value, 'pending' AS status
    FROM best WHERE least(surplus, shortfall) >= 1
),
cov AS (SELECT sku_id, dst_warehouse_id AS warehouse_id, sum(transfer_qty) AS covered FROM transfers GROUP BY 1, 2),
rem AS (
    SELECT n.*, coalesce(c.covered, 0) AS covered, greatest(0, n.shortfall - coalesce(c.covered, 0)) AS remaining
    FROM needs n LEFT JOIN cov c ON c.sku_id = n.sku_id AND c.warehouse_id = n.warehouse_id WHERE n.supplier_id IS NOT NULL
),
drafts AS (
    SELECT 'PO-20260701-' || upper(substr(md5(sku_id || ':' || warehouse_id), 1, 8)) AS po_number, sku_id, warehouse_id, supplier_id,
        round(greatest(remaining, rec - covered), 0) AS order_qty, unit_cost,
        CAST(round(greatest(remaining, rec - covered) * coalesce(unit_cost, 0), 2) AS DECIMAL(15, 2)) AS total_amount,
        'USD' AS currency, 'DRAFT' AS status, urgency
    FROM rem WHERE remaining >= 1
),
u AS (SELECT CAST(coalesce(sum(total_amount), 0) AS DOUBLE) / (500000 * 0.95) AS utilisation FROM drafts)
SELECT po_number, total_amount, total_amount <= 5000 AS auto_approve, utilisation, utilisation > 1 AS budget_breach,
    CASE WHEN utilisation <= 1 AND total_amount <= 5000 THEN 'APPROVED' ELSE 'DRAFT' END AS final_status
FROM drafts, u
