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
)
SELECT alert_id, alert_type, severity, title, raised_at, expires_at FROM alerts
WHERE (expires_at IS NULL OR expires_at > TIMESTAMPTZ '2026-07-01 00:00:00+00') AND raised_at < TIMESTAMPTZ '2026-07-01 00:00:00+00'
ORDER BY CASE severity WHEN 'CRITICAL' THEN 0 WHEN 'HIGH' THEN 1 WHEN 'MEDIUM' THEN 2 ELSE 3 END, raised_at DESC, alert_id LIMIT 30
