, log_dedup AS (SELECT * FROM stream_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
good AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS payload FROM log_dedup
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
      AND json_type(try(decode(value))) = 'OBJECT'
),
alerts AS (
    SELECT json_extract_string(payload, '$.alert_id') AS alert_id, json_extract_string(payload, '$.alert_type') AS alert_type,
        json_extract_string(payload, '$.severity') AS severity, json_extract_string(payload, '$.title') AS title,
        try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS raised_at,
        try_cast(json_extract_string(payload, '$.expires_at') AS TIMESTAMPTZ) AS expires_at,
        coalesce(try_cast(json_extract(payload, '$.probability') AS DOUBLE), 1.0) AS probability,
        coalesce(try_cast(json_extract(payload, '$.impact_score') AS DOUBLE), 50.0) AS impact_score,
        payload
    FROM good WHERE topic = 'ops.risk_alerts' AND json_extract_string(payload, '$.alert_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.alert_id') ORDER BY "offset", "partition") = 1
),
entities AS (
    SELECT DISTINCT alert_id, severity, e ->> '$.type' AS kind, e ->> '$.id' AS id
    FROM (SELECT alert_id, severity, unnest(CAST(payload -> '$.affected_entities' AS JSON[])) AS e FROM alerts
        WHERE (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00') AND raised_at < TIMESTAMPTZ '2026-07-01 00:00:00+00')
    WHERE e ->> '$.id' IS NOT NULL
),
hit AS (SELECT * FROM entities WHERE kind = 'supplier'),
offers AS (SELECT DISTINCT sku_id, supplier_id FROM sku_sourcing),
disrupted AS (
    SELECT alert_id, severity, sku_id, bool_or(named) AS named
    FROM (SELECT alert_id, severity, id AS sku_id, true AS named FROM entities WHERE kind = 'sku'
        UNION ALL SELECT h.alert_id, h.severity, o.sku_id, false FROM hit h JOIN offers o ON o.supplier_id = h.id)
    GROUP BY ALL
),
po AS (SELECT DISTINCT id, supplier_id FROM purchase_orders WHERE status IN ('APPROVED', 'SENT')),
items AS (SELECT DISTINCT line_id, po_id, sku_id, quantity FROM purchase_order_lines)
SELECT alert_id, severity, sku_id, named,
    (SELECT count(*) FROM offers o JOIN hit h ON h.id = o.supplier_id WHERE o.sku_id = d.sku_id AND h.alert_id = d.alert_id) AS suppliers_hit,
    (SELECT count(*) FROM offers o JOIN supplier_master m ON m.id = o.supplier_id WHERE m.is_active AND o.sku_id = d.sku_id
        AND NOT EXISTS (SELECT 1 FROM hit h WHERE h.id = o.supplier_id AND h.alert_id = d.alert_id)) AS suppliers_left,
    CAST((SELECT coalesce(sum(i.quantity), 0) FROM items i JOIN po p ON p.id = i.po_id JOIN hit h ON h.id = p.supplier_id
        WHERE i.sku_id = d.sku_id AND h.alert_id = d.alert_id) AS BIGINT) AS open_quantity
FROM disrupted d
