, h AS (
    SELECT c.id AS sku_id, CAST(i.date AS DATE) AS date, CAST(sum(units_sold) AS DOUBLE) AS qty
    FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE CAST(i.date AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2026-06-30' GROUP BY 1, 2 HAVING sum(units_sold) IS NOT NULL
),
prm AS (
    SELECT sku_id, avg(qty) FILTER (WHERE rn <= 30) AS base, avg(qty) FILTER (WHERE rn <= 7) AS recent FROM (
        SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS rn FROM h
    ) GROUP BY 1
),
fc AS (
    SELECT sku_id, CAST(DATE '2026-07-02' + CAST(k AS INTEGER) AS DATE) AS date, greatest(0, base + (recent - base) / 30 * k) AS v
    FROM prm, range(0, 90) t(k)
)
SELECT sku_id, date, CAST(round(v, 2) AS DECIMAL(12, 2)) AS predicted, CAST(round(0.85 * v, 2) AS DECIMAL(12, 2)) AS lower_bound,
    CAST(round(1.15 * v, 2) AS DECIMAL(12, 2)) AS upper_bound, 'trend-v1' AS model_version,
    TIMESTAMPTZ '2026-07-01 02:00:00+00' AS created_at
FROM fc
