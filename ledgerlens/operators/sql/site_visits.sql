-- Visits: a user's events with no pause of more than 30 minutes between them.
WITH ev AS (
    SELECT event_id, ingested_at, user_id, channel, lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type,
           CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(event_time, '%Y-%m-%d %H:%M:%S') END AS ts
    FROM funnel_events WHERE user_id IS NOT NULL
), v AS (
    SELECT * FROM ev WHERE ts IS NOT NULL QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) = 1
), chans AS (
    SELECT DISTINCT channel FROM ad_spend WHERE channel IS NOT NULL AND date IS NOT NULL
), gaps AS (
    SELECT v.*, c.channel AS matched, list_position(['page_view', 'add_to_cart', 'checkout', 'purchase'], event_type) AS stage,
           COALESCE(ts - lag(ts) OVER w > INTERVAL 30 MINUTE, true) AS begins
    FROM v LEFT JOIN chans c ON lower(c.channel) = lower(regexp_replace(v.channel, '^\s+|\s+$', '', 'g'))
    WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), numbered AS (
    SELECT *, SUM(CAST(begins AS INT)) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS visit FROM gaps
)
SELECT user_id, CAST(visit AS INT) AS visit_number, MIN(ts) AS started_at, MAX(ts) AS ended_at, COUNT(*) AS events,
       first(matched ORDER BY ts, event_id) FILTER (WHERE matched IS NOT NULL) AS channel,
       ['page_view', 'add_to_cart', 'checkout', 'purchase'][MAX(NULLIF(stage, 0))] AS furthest_stage,
       bool_or(event_type = 'checkout') AS converted
FROM numbered GROUP BY user_id, visit
