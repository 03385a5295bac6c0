,  log_dedup AS (SELECT * FROM stream_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
good AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS payload FROM log_dedup
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
      AND json_type(try(decode(value))) = 'OBJECT'
),
ev AS (
    SELECT json_extract_string(payload, '$.sku_id') AS sku_id, json_extract_string(payload, '$.warehouse_id') AS warehouse_id,
        try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS t
    FROM good WHERE topic = 'ops.inventory_events' AND json_extract_string(payload, '$.event_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.event_id') ORDER BY "offset", "partition") = 1
),
last AS (SELECT sku_id, warehouse_id, max(t) AS lt FROM ev GROUP BY 1, 2),
pos AS (SELECT * FROM stock_positions QUALIFY row_number() OVER (PARTITION BY sku_id, warehouse_id ORDER BY sku_id) = 1),
j AS (
    SELECT p.*, l.lt, CAST(c.unit_cost AS DOUBLE) AS cost,
        l.lt IS NULL OR l.lt < TIMESTAMPTZ '2026-04-02 00:00:00+00' AS slow
    FROM pos p LEFT JOIN last l USING (sku_id, warehouse_id) LEFT JOIN sku_catalog c ON c.id = p.sku_id WHERE p.is_active
)
SELECT warehouse_id, count(*) AS positions,
    count(*) FILTER (WHERE quantity_on_hand + coalesce(quantity_in_transit, 0) < reorder_point) AS below_reorder,
    count(*) FILTER (WHERE quantity_on_hand = 0) AS out_of_stock,
    count(*) FILTER (WHERE coalesce(quantity_on_hand > max_stock_level, false)) AS overstocked,
    count(*) FILTER (WHERE slow) AS slow_movers,
    coalesce(sum(CASE WHEN slow THEN quantity_on_hand * coalesce(cost, 0) END), 0) AS slow_value
FROM j GROUP BY ROLLUP (warehouse_id)
