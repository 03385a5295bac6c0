, log_dedup AS (SELECT * FROM stream_messages QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset" ORDER BY "offset") = 1),
good AS (
    SELECT topic, "partition", "offset", "timestamp", try(decode(value)) AS payload FROM log_dedup
    WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
      AND json_type(try(decode(value))) = 'OBJECT'
),
msgs AS (
    SELECT "partition", "offset", json_extract_string(payload, '$.decision_id') AS decision_id,
        json_extract_string(payload, '$.agent_name') AS agent_name, json_extract_string(payload, '$.decision_type') AS decision_type,
        json_extract_string(payload, '$.status') AS status, json_extract_string(payload, '$.approved_by') AS approved_by,
        try_cast(json_extract(payload, '$.confidence') AS DOUBLE) AS confidence,
        try_cast(json_extract(payload, '$.requires_approval') AS BOOLEAN) AS requires_approval,
        try_cast(json_extract_string(payload, '$.timestamp') AS TIMESTAMPTZ) AS t
    FROM good WHERE topic = 'ops.agent_decisions' AND json_extract_string(payload, '$.decision_id') IS NOT NULL
),
state AS (
    SELECT decision_id, agent_name, decision_type, status, approved_by, confidence, requires_approval, status = 'pending' AS pending,
        t AS updated_at, count(*) OVER (PARTITION BY decision_id) AS messages
    FROM msgs QUALIFY row_number() OVER (PARTITION BY decision_id ORDER BY t DESC NULLS LAST, "partition" DESC, "offset" DESC) = 1
)
SELECT agent_name, count(*) FILTER (WHERE status = 'approved') AS approved, count(*) FILTER (WHERE status = 'rejected') AS rejected,
    coalesce(count(*) FILTER (WHERE status = 'approved') / nullif(count(*) FILTER (WHERE status IN ('approved', 'rejected')), 0), 0.0) AS approval_rate
FROM state GROUP BY 1
