, log_dedup AS (SELECT * FROM stream_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
good AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS payload FROM log_dedup
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
      AND json_type(try(decode(value))) = 'OBJECT'
),
upd AS (
    SELECT "partition", "offset", json_extract_string(payload, '$.model_version') AS model_version,
        try_cast(json_extract(payload, '$.metrics.mape') AS DOUBLE) AS mape,
        try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS t
    FROM good WHERE topic = 'ops.forecast_updates' AND json_extract_string(payload, '$.model_version') IS NOT NULL
),
latest AS (
    SELECT model_version, mape, t AS published_at FROM upd
    QUALIFY row_number() OVER (PARTITION BY model_version ORDER BY t DESC NULLS LAST, "offset" DESC, "partition" DESC) = 1
)
, pos AS (SELECT * FROM latest WHERE mape > 0)
, weights AS (SELECT model_version, mape, (1 / mape) / (SELECT sum(1 / mape) FROM pos) AS weight FROM pos WHERE (SELECT count(*) FROM pos) >= 2
UNION ALL
SELECT model_version, mape, 1.0 / (SELECT count(*) FROM latest) FROM latest WHERE (SELECT count(*) FROM pos) < 2
),
rows AS (
    SELECT f.*, coalesce(w.weight, 0.33) AS w FROM (
        SELECT * FROM demand_forecasts QUALIFY row_number() OVER (PARTITION BY model_version, sku_id, date ORDER BY created_at DESC) = 1
    ) f LEFT JOIN weights w USING (model_version)
)
SELECT sku_id, date, sum(w * CAST(predicted AS DOUBLE)) / sum(w) AS predicted, sum(w * CAST(lower_bound AS DOUBLE)) / sum(w) AS lower_bound,
    sum(w * CAST(upper_bound AS DOUBLE)) / sum(w) AS upper_bound, CAST(count(DISTINCT model_version) AS INTEGER) AS n_models
FROM rows GROUP BY 1, 2
