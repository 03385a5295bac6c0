, po AS (
    SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
r AS (
    SELECT supplier_id,
        count(*) FILTER (WHERE status = 'RECEIVED' AND actual_delivery_date IS NOT NULL) AS n,
        count(*) FILTER (WHERE status = 'RECEIVED' AND actual_delivery_date IS NOT NULL AND actual_delivery_date <= promised_delivery_date) AS ot,
        avg(CASE WHEN status = 'RECEIVED' AND actual_delivery_date IS NOT NULL THEN (epoch(actual_delivery_date) - epoch(created_at)) / 86400 END) AS lm,
        stddev_samp(CASE WHEN status = 'RECEIVED' AND actual_delivery_date IS NOT NULL THEN (epoch(actual_delivery_date) - epoch(created_at)) / 86400 END) AS ls
    FROM po WHERE created_at >= TIMESTAMP '2026-06-01' AND created_at < TIMESTAMP '2026-07-01' GROUP BY 1
)
, perf AS (SELECT m.id AS supplier_id, coalesce(r.n, 0) AS deliveries, coalesce(r.ot, 0) AS on_time,
    round(CASE WHEN coalesce(r.n, 0) > 0 THEN 100.0 * r.ot / r.n ELSE 50.0 END, 2) AS otif_pct, 0.0 AS reject_rate,
    round(CASE WHEN coalesce(r.n, 0) > 0 THEN r.lm ELSE 14.0 END, 2) AS lead_time_avg,
    round(CASE WHEN coalesce(r.n, 0) >= 2 THEN r.ls ELSE 2.0 END, 2) AS lead_time_std
FROM supplier_master m LEFT JOIN r ON r.supplier_id = m.id WHERE m.is_active
),
f AS (
    SELECT p.*, greatest(0, 100 - otif_pct) AS otif_risk, least(100, 10 * reject_rate) AS quality_risk, 30.0 AS financial_risk,
        30.0 AS country_risk, least(100, 100 * lead_time_std / greatest(lead_time_avg, 1)) AS lead_risk, 25.0 AS capacity_risk,
        CASE WHEN m.risk_score IS NULL OR m.risk_score = 0 THEN 50.0 ELSE CAST(m.risk_score AS DOUBLE) END AS previous_score
    FROM perf p JOIN supplier_master m ON m.id = p.supplier_id
),
s AS (
    SELECT *, round(least(100, greatest(0, 0.25 * otif_risk + 0.20 * quality_risk + 0.20 * financial_risk + 0.15 * country_risk
        + 0.10 * lead_risk + 0.10 * capacity_risk)), 2) AS risk_score FROM f
),
scored AS (SELECT supplier_id, risk_score, otif_pct AS otif_rate, lead_time_avg FROM s),
promos AS (
    SELECT DISTINCT record_id, sku_id, start_date, coalesce(end_date, DATE '9999-01-01') AS end_date, coalesce(value, 0) AS value
    FROM external_records WHERE kind = 'promotion'
),
holidays AS (SELECT DISTINCT start_date FROM external_records WHERE kind = 'holiday'),
rows AS (
    SELECT c.id AS sku_id, CAST(i.date AS DATE) AS date, i.units_sold, i.inventory_level FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE CAST(i.date AS DATE) BETWEEN DATE '2026-07-01' - 730 AND DATE '2026-07-01'
),
daily AS (SELECT sku_id, date, sum(units_sold) AS q FROM rows WHERE units_sold IS NOT NULL GROUP BY 1, 2),
means AS (
    SELECT sku_id, avg(q) FILTER (WHERE date >= DATE '2026-06-24' AND date < DATE '2026-07-01') AS a7, avg(q) FILTER (WHERE date >= DATE '2026-06-17' AND date < DATE '2026-07-01') AS a14,
        avg(q) FILTER (WHERE date >= DATE '2026-06-01' AND date < DATE '2026-07-01') AS a30, avg(q) FILTER (WHERE date >= DATE '2026-04-02' AND date < DATE '2026-07-01') AS a90
    FROM daily GROUP BY 1
),
stock AS (
    SELECT sku_id, sum(quantity_on_hand) AS stock FROM (SELECT DISTINCT sku_id, warehouse_id, quantity_on_hand, is_active FROM stock_positions) WHERE is_active GROUP BY 1
),
june AS (
    SELECT sku_id, sum(units_sold) / nullif(avg(inventory_level), 0) AS turnover_rate, avg(CAST(inventory_level = 0 AS INT)) AS stockout_frequency
    FROM rows WHERE date >= DATE '2026-06-01' AND date < DATE '2026-07-01' GROUP BY 1
),
prim AS (SELECT sku_id, min(supplier_id) AS supplier_id FROM sku_sourcing WHERE is_primary GROUP BY 1),
today AS (SELECT sku_id, max(value) AS value FROM promos WHERE start_date <= DATE '2026-07-01' AND end_date > DATE '2026-07-01' GROUP BY 1)
SELECT m.sku_id, TIMESTAMP '2026-07-01' AS event_timestamp, a7 AS sales_7d_avg, a14 AS sales_14d_avg, a30 AS sales_30d_avg, a90 AS sales_90d_avg,
    a7 / (a30 + 1e-8) AS trend_7_30, a30 / (a90 + 1e-8) AS seasonality_index, 2 AS day_of_week, 27 AS week_of_year, 0 AS is_weekend,
    CAST(DATE '2026-07-01' IN (SELECT start_date FROM holidays) AS INT) AS is_holiday, CAST(t.value IS NOT NULL AS INT) AS promo_flag,
    coalesce(t.value, 0) AS promo_discount_pct, sc.risk_score, sc.otif_rate, sc.lead_time_avg, stock / nullif(a30, 0) AS days_of_supply, turnover_rate, stockout_frequency
FROM means m LEFT JOIN stock USING (sku_id) LEFT JOIN june USING (sku_id) LEFT JOIN prim USING (sku_id) LEFT JOIN scored sc ON sc.supplier_id = prim.supplier_id
LEFT JOIN today t ON t.sku_id = m.sku_id
