, contracts AS (
    SELECT DISTINCT record_id, supplier_id, start_date, end_date, auto_renewal, value FROM external_records WHERE kind = 'contract' AND status = 'active'
),
po AS (SELECT * FROM purchase_orders QUALIFY row_number() OVER (PARTITION BY id ORDER BY id) = 1),
spend AS (
    SELECT supplier_id, sum(total_amount) AS spend FROM po
    WHERE created_at >= TIMESTAMP '2025-07-01' AND created_at < TIMESTAMP '2026-07-01' AND status <> 'CANCELLED' AND upper(currency) = 'USD' GROUP BY 1
)
SELECT c.record_id, c.supplier_id, c.end_date, CAST(c.end_date - DATE '2026-07-01' AS INT) AS days_left, c.auto_renewal, c.value AS contract_value,
    EXISTS (SELECT 1 FROM contracts n WHERE n.supplier_id = c.supplier_id AND n.record_id <> c.record_id AND n.start_date <= c.end_date AND n.end_date > DATE '2026-09-29') AS covered,
    coalesce(s.spend, 0) AS spend_12m
FROM contracts c LEFT JOIN spend s ON s.supplier_id = c.supplier_id WHERE c.end_date BETWEEN DATE '2026-07-01' AND DATE '2026-09-29'
