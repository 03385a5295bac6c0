, po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
past AS (
    SELECT supplier_id, epoch_us(actual_delivery_date) - epoch_us(created_at) AS took FROM po
    WHERE status = 'RECEIVED' AND actual_delivery_date < TIMESTAMP '2026-07-01'
),
late AS (
    SELECT o.id, o.supplier_id, o.created_at, o.promised_delivery_date, median(p.took) AS lead
    FROM po o LEFT JOIN past p ON p.supplier_id = o.supplier_id AND p.took > epoch_us(TIMESTAMP '2026-07-01') - epoch_us(o.created_at)
    WHERE o.status = 'SENT' GROUP BY ALL
),
due AS (SELECT *, epoch_us(created_at) + lead AS arrival, epoch_us(promised_delivery_date) AS promised FROM late)
SELECT id AS po_id, supplier_id, lead / 86400e6 AS expected_lead_days, CAST(make_timestamp(CAST(arrival AS BIGINT)) AS DATE) AS expected_date,
    (arrival - promised) / 86400e6 AS delay_days,
    coalesce(coalesce(arrival, epoch_us(TIMESTAMP '2026-07-01')) - promised > 86400e6, false) AS at_risk
FROM due
