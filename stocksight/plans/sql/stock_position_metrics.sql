, pos AS (SELECT * FROM stock_positions QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY sku_id) = 1),
fc AS (
    SELECT sku_id, CAST(predicted AS DOUBLE) AS demand FROM demand_forecasts WHERE date = DATE '2026-07-02'
    QUALIFY row_number() OVER (PARTITION BY sku_id ORDER BY created_at DESC, model_version DESC) = 1
)
SELECT p.sku_id, p.warehouse_id, p.quantity_on_hand AS available, p.quantity_on_hand <= p.reorder_point AS below_reorder, f.demand,
    CASE WHEN f.demand IS NULL THEN NULL WHEN f.demand <= 0 THEN CAST('inf' AS DOUBLE) ELSE p.quantity_on_hand / f.demand END AS days_of_stock
FROM pos p LEFT JOIN fc f ON f.sku_id = p.sku_id
