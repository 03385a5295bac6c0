,
promos AS (
    SELECT DISTINCT record_id, sku_id, start_date, coalesce(end_date, DATE '9999-01-01') AS end_date, coalesce(value, 0) AS value
    FROM external_records WHERE kind = 'promotion'
),
holidays AS (SELECT DISTINCT start_date FROM external_records WHERE kind = 'holiday'),
days AS (SELECT DISTINCT c.id AS sku_id, CAST(i.date AS DATE) AS date FROM store_inventory i JOIN sku_catalog c ON c.sku = i.product_id)
SELECT d.sku_id, d.date, CAST(max(p.value) IS NOT NULL AS INT) AS promo_flag, coalesce(max(p.value), 0) AS discount,
    CAST(d.date IN (SELECT start_date FROM holidays) AS INT) AS holiday_flag
FROM days d LEFT JOIN promos p ON p.sku_id = d.sku_id AND d.date >= p.start_date AND d.date < p.end_date GROUP BY d.sku_id, d.date
