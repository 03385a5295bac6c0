, pos AS (SELECT * FROM stock_positions QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY sku_id) = 1),
stock AS (SELECT sku_id, sum(quantity_on_hand + coalesce(quantity_in_transit, 0)) AS stock FROM pos WHERE is_active GROUP BY 1),
fc AS (
    SELECT sku_id, date, CAST(predicted AS DOUBLE) AS predicted FROM demand_forecasts WHERE date BETWEEN DATE '2026-07-02' AND DATE '2026-07-15'
    QUALIFY row_number() OVER (PARTITION BY sku_id, date ORDER BY created_at DESC, model_version DESC) = 1
),
days AS (SELECT CAST(d AS DATE) AS date FROM range(DATE '2026-07-02', DATE '2026-07-16', INTERVAL 1 DAY) t(d)),
expected AS (
    SELECT s.sku_id, d.date, coalesce(f.predicted, m.mean) AS demand
    FROM (SELECT sku_id, avg(predicted) AS mean FROM fc GROUP BY 1) m JOIN stock s USING (sku_id) CROSS JOIN days d
    LEFT JOIN fc f ON f.sku_id = s.sku_id AND f.date = d.date
),
running AS (SELECT *, sum(demand) OVER (PARTITION BY sku_id ORDER BY date) AS so_far, sum(demand) OVER (PARTITION BY sku_id) AS total FROM expected)
SELECT sku_id, stock, any_value(total) AS demand_14d, any_value(total) - stock AS shortfall, min(date) AS stockout_date,
    CAST(min(date) - DATE '2026-07-01' AS INT) AS days_left
FROM running JOIN stock USING (sku_id) WHERE round(so_far - stock, 6) > 0 GROUP BY sku_id, stock
