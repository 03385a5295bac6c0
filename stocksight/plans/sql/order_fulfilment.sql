, po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
items AS (SELECT * FROM purchase_order_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY line_id) = 1),
delivered AS (
    SELECT p.id, p.supplier_id, CAST(date_trunc('month', p.actual_delivery_date) AS DATE) AS month,
        coalesce(p.actual_delivery_date <= p.promised_delivery_date, false) AS on_time,
        bool_and(coalesce(i.received_quantity, 0) >= i.quantity) AS in_full,
        sum(least(coalesce(i.received_quantity, 0), i.quantity)) AS got, sum(i.quantity) AS ordered
    FROM po p JOIN items i ON i.po_id = p.id WHERE p.status = 'RECEIVED' AND p.actual_delivery_date < TIMESTAMP '2026-07-01' GROUP BY ALL
)
SELECT supplier_id, month, count(*) AS orders, count(*) FILTER (WHERE on_time) AS on_time, count(*) FILTER (WHERE in_full) AS in_full,
    count(*) FILTER (WHERE on_time AND in_full) AS otif, 100.0 * count(*) FILTER (WHERE on_time AND in_full) / count(*) AS otif_pct,
    CAST(100.0 * sum(got) / nullif(sum(ordered), 0) AS DOUBLE) AS fill_rate_pct
FROM delivered GROUP BY 1, 2
