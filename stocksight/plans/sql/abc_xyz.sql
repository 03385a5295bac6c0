, sales AS (
    SELECT c.id AS sku_id, CAST(i.date AS DATE) AS date, i.units_sold, i.units_sold * i.price AS revenue
    FROM inv_dedup i JOIN sku_catalog c ON c.sku = i.product_id
    WHERE CAST(i.date AS DATE) BETWEEN DATE '2024-07-01' AND DATE '2026-07-01' AND i.units_sold IS NOT NULL
),
val AS (SELECT sku_id, sum(revenue) AS value FROM sales GROUP BY 1),
cvs AS (
    SELECT sku_id, CASE WHEN avg(q) <> 0 THEN stddev_pop(q) / avg(q) END AS cv
    FROM (SELECT sku_id, date, sum(units_sold) AS q FROM sales GROUP BY 1, 2) GROUP BY 1
),
cls AS (
    SELECT v.sku_id, v.value, sum(v.value) OVER (ORDER BY v.value DESC, v.sku_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) / sum(v.value) OVER () AS cum_share, c.cv
    FROM val v LEFT JOIN cvs c USING (sku_id)
),
lab AS (
    SELECT *, CASE WHEN cum_share <= 0.80 THEN 'A' WHEN cum_share <= 0.95 THEN 'B' ELSE 'C' END AS abc,
        CASE WHEN cv <= 0.5 THEN 'X' WHEN cv <= 1 THEN 'Y' ELSE 'Z' END AS xyz
    FROM cls
)
SELECT sku_id, value, cum_share, abc, cv, xyz, count(*) OVER (PARTITION BY abc, xyz) AS matrix_count FROM lab
