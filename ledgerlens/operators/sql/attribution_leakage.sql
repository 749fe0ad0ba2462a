-- Users with intent who never converted on a date with reported revenue.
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
), conv AS (
    SELECT DISTINCT user_id FROM v
    WHERE event_type = 'checkout' AND user_id IS NOT NULL
      AND date IN (SELECT report_date FROM reported_revenue WHERE report_date IS NOT NULL)
)
SELECT user_id, MIN(ts) AS ts, 'Medium' AS severity
FROM v
WHERE event_type = 'add_to_cart' AND user_id IS NOT NULL AND user_id NOT IN (SELECT user_id FROM conv)
GROUP BY user_id
