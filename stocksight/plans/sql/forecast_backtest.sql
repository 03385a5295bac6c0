, h AS (
    SELECT c.id AS sku_id, CAST(i.date AS DATE) AS date, CAST(sum(units_sold) AS DOUBLE) AS qty
    FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE CAST(i.date AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2026-06-30' GROUP BY 1, 2 HAVING sum(units_sold) IS NOT NULL
),
prm AS (
    SELECT sku_id, avg(qty) FILTER (WHERE rn <= 30) AS base, avg(qty) FILTER (WHERE rn <= 7) AS recent FROM (
        SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY date DESC) AS rn FROM h WHERE date <= DATE '2026-05-31'
    ) GROUP BY 1
),
fc AS (
    SELECT sku_id, CAST(DATE '2026-06-01' + CAST(k AS INTEGER) AS DATE) AS date,
        greatest(0, base + (recent - base) / 30 * k) AS predicted
    FROM prm, range(0, 30) t(k)
)
SELECT fc.sku_id, fc.date, predicted, 0.85 * predicted AS lower, 1.15 * predicted AS upper, h.qty AS actual
FROM fc JOIN h ON h.sku_id = fc.sku_id AND h.date = fc.date
