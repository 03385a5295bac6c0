, connections AS (
    SELECT DISTINCT log_id, connection_id, user_id,
        list_filter(coalesce(channels, []), lambda c: c IN ('agent_activity', 'alerts', 'kpi_updates', 'decisions', 'inventory', 'forecasting', 'risk', 'all')) AS valid
    FROM hub_log WHERE kind = 'connection'
),
sent AS (SELECT DISTINCT log_id, event_type, target, channel, user_id, exclude_user FROM hub_log WHERE kind = 'event')
SELECT e.log_id AS event_id, c.log_id AS connection_log_id, c.connection_id, c.user_id, e.event_type
FROM sent e JOIN connections c ON CASE e.target
    WHEN 'all' THEN coalesce(c.user_id <> e.exclude_user, true)
    WHEN 'user' THEN coalesce(c.user_id = e.user_id, false)
    ELSE coalesce(len(c.valid) = 0 OR list_contains(c.valid, 'all') OR list_contains(c.valid, e.channel), false)
END
