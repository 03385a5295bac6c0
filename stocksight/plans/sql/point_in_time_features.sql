, log_dedup AS (SELECT * FROM stream_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
good AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS payload FROM log_dedup
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
      AND json_type(try(decode(value))) = 'OBJECT'
)
, ev AS (
    SELECT json_extract_string(payload, '$.event_id') AS event_id, json_extract_string(payload, '$.sku_id') AS sku_id,
        json_extract_string(payload, '$.warehouse_id') AS warehouse_id, try_cast(json_extract(payload, '$.quantity') AS DOUBLE) AS quantity,
        try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS t
    FROM good WHERE topic = 'ops.inventory_events' AND json_extract_string(payload, '$.event_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.event_id') ORDER BY "offset", "partition") = 1
),
sig AS (
    SELECT json_extract_string(payload, '$.signal_id') AS signal_id, json_extract_string(payload, '$.sku_id') AS sku_id,
        json_extract_string(payload, '$.warehouse_id') AS warehouse_id, try_cast(json_extract(payload, '$.value') AS DOUBLE) AS value,
        try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS t
    FROM good WHERE topic = 'ops.demand_signals' AND json_extract_string(payload, '$.signal_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.signal_id') ORDER BY "offset", "partition") = 1
),
sig_ok AS (SELECT * FROM sig WHERE warehouse_id IS NOT NULL AND t IS NOT NULL)
SELECT e.event_id, e.sku_id, e.warehouse_id, e.t AS event_time, e.quantity,
    (SELECT s.value FROM sig_ok s WHERE s.sku_id = e.sku_id AND s.warehouse_id = e.warehouse_id AND s.t <= e.t ORDER BY s.t DESC, s.signal_id DESC LIMIT 1) AS signal_value,
    (SELECT s.t FROM sig_ok s WHERE s.sku_id = e.sku_id AND s.warehouse_id = e.warehouse_id AND s.t <= e.t ORDER BY s.t DESC, s.signal_id DESC LIMIT 1) AS signal_time
FROM ev e
