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
, g AS (SELECT *, coalesce(mape <= 15, false) AS passed FROM latest),
p AS (SELECT arg_max(model_version, (published_at, model_version)) AS prod FROM g WHERE passed)
SELECT model_version, mape, published_at, passed,
    CASE WHEN NOT passed THEN 'None' WHEN model_version = (SELECT prod FROM p) THEN 'Production' ELSE 'Archived' END AS stage
FROM g
