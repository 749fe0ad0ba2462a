-- Text profile of the funnel feed, values as stored.
WITH long AS (
    SELECT 'event_time' AS column_name, event_time AS value FROM funnel_events WHERE event_time IS NOT NULL
    UNION ALL
    SELECT 'user_id' AS column_name, user_id AS value FROM funnel_events WHERE user_id IS NOT NULL
    UNION ALL
    SELECT 'event_type' AS column_name, event_type AS value FROM funnel_events WHERE event_type IS NOT NULL
    UNION ALL
    SELECT 'channel' AS column_name, channel AS value FROM funnel_events WHERE channel IS NOT NULL
    UNION ALL
    SELECT 'campaign_id' AS column_name, campaign_id AS value FROM funnel_events WHERE campaign_id IS NOT NULL
    UNION ALL
    SELECT 'page_url' AS column_name, page_url AS value FROM funnel_events WHERE page_url IS NOT NULL
), f AS (
    SELECT column_name, value, COUNT(*) AS n FROM long GROUP BY column_name, value
), r AS (
    SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY n DESC, value) AS rn FROM f
)
SELECT column_name, SUM(n) AS count, COUNT(*) AS unique,
       MAX(CASE WHEN rn = 1 THEN value END) AS top, MAX(CASE WHEN rn = 1 THEN n END) AS freq
FROM r GROUP BY column_name
