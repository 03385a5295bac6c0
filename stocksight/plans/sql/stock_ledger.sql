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
)
SELECT warehouse_id, sku_id, sum(quantity) AS balance, count(*) AS events, max(t) AS last_event_at FROM ev GROUP BY 1, 2
