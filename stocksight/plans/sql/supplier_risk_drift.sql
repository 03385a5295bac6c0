, po AS (
    SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1
),
wk AS (
    SELECT supplier_id, CAST(date_trunc('week', actual_delivery_date) AS DATE) AS week,
        avg((epoch(actual_delivery_date) - epoch(promised_delivery_date)) / 86400) AS x
    FROM po WHERE status = 'RECEIVED' AND actual_delivery_date IS NOT NULL AND promised_delivery_date IS NOT NULL GROUP BY 1, 2
),
st AS (
    SELECT *, avg(x) OVER (PARTITION BY supplier_id) AS m, stddev_pop(x) OVER (PARTITION BY supplier_id) AS s,
        row_number() OVER (PARTITION BY supplier_id ORDER BY week) AS k
    FROM wk
),
cs AS (
    SELECT supplier_id, week, x, m, s, k, greatest(0, x - m - 0.5 * s) AS cusum FROM st WHERE k = 1
    UNION ALL
    SELECT st.supplier_id, st.week, st.x, st.m, st.s, st.k, greatest(0, cs.cusum + st.x - st.m - 0.5 * st.s)
    FROM cs JOIN st ON st.supplier_id = cs.supplier_id AND st.k = cs.k + 1
)
SELECT supplier_id, week, x AS mean_delay_days, CASE WHEN s > 0 THEN (x - m) / s END AS z,
    coalesce(abs(CASE WHEN s > 0 THEN (x - m) / s END) > 3, false) AS spike, cusum, cusum > 5 * s AS drift
FROM cs
