, d AS (
    SELECT product_id, CAST(sum(units_sold) AS DOUBLE) AS dem FROM inv_dedup
    WHERE date BETWEEN '2025-07-01' AND '2026-06-30' GROUP BY 1
),
best AS (
    SELECT s.sku_id, arg_min(s.supplier_id, (m.lead_time_days IS NULL, m.lead_time_days, s.supplier_id)) AS supplier_id
    FROM (SELECT DISTINCT sku_id, supplier_id FROM sku_sourcing) s JOIN supplier_master m ON m.id = s.supplier_id
    WHERE m.is_active GROUP BY 1
),
j AS (
    SELECT c.id AS sku_id, d.dem AS annual_demand, CAST(c.unit_cost AS DOUBLE) AS unit_cost,
        sqrt(2 * d.dem * 50 / (0.25 * CAST(c.unit_cost AS DOUBLE))) AS eoq, b.supplier_id
    FROM sku_catalog c JOIN d ON d.product_id = c.sku LEFT JOIN best b ON b.sku_id = c.id
    WHERE d.dem > 0 AND c.unit_cost > 0
)
SELECT sku_id, annual_demand, unit_cost, eoq, annual_demand / eoq AS orders_per_year,
    annual_demand * unit_cost + (annual_demand / eoq) * 50 + (eoq / 2) * 0.25 * unit_cost AS annual_cost, supplier_id
FROM j
