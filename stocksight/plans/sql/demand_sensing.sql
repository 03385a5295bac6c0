,  log_dedup AS (SELECT * FROM stream_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
good AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS payload FROM log_dedup
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
      AND json_type(try(decode(value))) = 'OBJECT'
),
sig AS (
    SELECT json_extract_string(payload, '$.sku_id') AS sku_id, try_cast(json_extract(payload, '$.value') AS DOUBLE) AS value,
        try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS t
    FROM good WHERE topic = 'ops.demand_signals' AND json_extract_string(payload, '$.signal_id') IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.signal_id') ORDER BY "offset", "partition") = 1
),
per AS (
    SELECT sku_id, time_bucket(INTERVAL 15 MINUTE, t) AS window_start, sum(value) AS demand
    FROM sig WHERE t IS NOT NULL AND sku_id IS NOT NULL GROUP BY 1, 2
),
b AS (
    SELECT *, coalesce(sum(demand) OVER (PARTITION BY sku_id ORDER BY window_start RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 SECOND PRECEDING), 0) / 2880.0 AS baseline
    FROM per
)
SELECT sku_id, window_start, demand, baseline, CASE WHEN baseline <> 0 THEN 100.0 * (demand - baseline) / baseline END AS deviation_pct,
    coalesce(abs(CASE WHEN baseline <> 0 THEN 100.0 * (demand - baseline) / baseline END) > 15, false) AS flagged,
    CASE WHEN demand > baseline THEN 'spike' ELSE 'drop' END AS direction
FROM b
