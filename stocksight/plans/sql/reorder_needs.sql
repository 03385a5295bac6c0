, pos AS (SELECT * FROM stock_positions QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY sku_id) = 1),
fc AS (
    SELECT sku_id, CAST(predicted AS DOUBLE) AS demand FROM demand_forecasts WHERE date = DATE '2026-07-02'
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY created_at DESC, model_version DESC) = 1
),
prim AS (
    SELECT s.sku_id, min(s.supplier_id) AS supplier_id FROM sku_sourcing s JOIN supplier_master m ON m.id = s.supplier_id
    WHERE s.is_primary GROUP BY 1
),
j AS (
    SELECT p.sku_id, p.warehouse_id, c.sku AS sku_code, c.category, coalesce(CAST(c.unit_cost AS DOUBLE), 0) AS unit_cost,
        p.quantity_on_hand + p.quantity_in_transit AS eff, p.reorder_point, p.safety_stock, f.demand,
        CASE WHEN m.lead_time_days IS NULL OR m.lead_time_days = 0 THEN 14.0 ELSE CAST(m.lead_time_days AS DOUBLE) END AS lead,
        pr.supplier_id
    FROM pos p JOIN sku_catalog c ON c.id = p.sku_id LEFT JOIN fc f ON f.sku_id = p.sku_id
    LEFT JOIN prim pr ON pr.sku_id = p.sku_id LEFT JOIN supplier_master m ON m.id = pr.supplier_id
    WHERE p.is_active AND p.quantity_on_hand + p.quantity_in_transit < p.reorder_point
),
k AS (
    SELECT *, reorder_point - eff AS sf,
        eff / greatest(coalesce(demand, 10.0), 1.0) AS dos,
        greatest(reorder_point - eff + coalesce(safety_stock, 0), CASE WHEN demand IS NULL OR demand = 0 THEN 10.0 ELSE demand END * lead) AS qty
    FROM j
)
SELECT sku_id, warehouse_id, sku_code, category, unit_cost, eff AS effective_stock, reorder_point, round(sf, 2) AS shortfall,
    round(dos, 1) AS days_of_stock, coalesce(demand, 10.0) AS daily_demand, lead AS lead_time_days, round(qty, 0) AS recommended_order_qty,
    round(qty * unit_cost, 2) AS estimated_cost, supplier_id,
    CASE WHEN dos < lead THEN 'critical' ELSE 'normal' END AS urgency
FROM k
