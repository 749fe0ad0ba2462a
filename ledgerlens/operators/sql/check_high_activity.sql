-- Users with more than ten valid events.
WITH ev AS (
    SELECT event_id, ingested_at, user_id, channel,
           CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(event_time, '%Y-%m-%d')) END AS ts,
           lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type
    FROM funnel_events
), v AS (
    SELECT event_id, ts, CAST(ts AS DATE) AS date, user_id, event_type, channel
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
          FROM ev WHERE ts IS NOT NULL)
    WHERE rn = 1
), u AS (SELECT user_id, COUNT(*) AS n FROM v WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT COUNT(*) FILTER (WHERE n > 10) AS user_count,
       CASE WHEN COUNT(*) FILTER (WHERE n > 10) < 5 THEN 'PASS' ELSE 'REVIEW' END AS status
FROM u
