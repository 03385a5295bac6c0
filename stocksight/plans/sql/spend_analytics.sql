, po AS (
    SELECT p.*, date_trunc('month', p.created_at)::DATE AS month, m.country FROM (
        SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
    ) p LEFT JOIN supplier_master m ON m.id = p.supplier_id
    WHERE p.status <> 'CANCELLED' AND upper(p.currency) = 'USD'
),
g AS (
    SELECT supplier_id, country, month, sum(total_amount) AS spend, count(*) AS orders, GROUPING(supplier_id, country, month) AS gid
    FROM po GROUP BY GROUPING SETS ((supplier_id, month), (country, month), (month))
)
SELECT a.supplier_id, a.country, a.month, CAST(a.spend AS DECIMAL(25, 2)) AS spend, a.orders, CAST(a.spend AS DOUBLE) / a.orders AS avg_order,
    100.0 * (CAST(a.spend AS DOUBLE) / CAST(b.spend AS DOUBLE) - 1) AS yoy_pct
FROM g a LEFT JOIN g b ON a.gid = b.gid AND a.supplier_id IS NOT DISTINCT FROM b.supplier_id
    AND a.country IS NOT DISTINCT FROM b.country AND b.month + INTERVAL 12 MONTH = a.month
