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
)
SELECT supplier_id, TIMESTAMP '2026-07-01 00:00:00' AS event_timestamp, risk_score, otif_pct AS otif_rate, 100 - quality_risk AS quality_rate, lead_time_avg
FROM s
