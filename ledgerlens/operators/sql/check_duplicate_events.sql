-- Repeated (event_time, user_id, event_type) groups among stored rows.
WITH g AS (
    SELECT event_time, user_id, event_type, COUNT(*) AS n FROM funnel_events
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL AND event_type IS NOT NULL
    GROUP BY event_time, user_id, event_type
)
SELECT COUNT(*) FILTER (WHERE n > 1) AS duplicate_count,
       CASE WHEN COUNT(*) FILTER (WHERE n > 1) = 0 THEN 'PASS' ELSE 'FAIL' END AS status
FROM g
