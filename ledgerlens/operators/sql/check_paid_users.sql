-- Converter counts with verdicts.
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
), u AS (SELECT user_id, COUNT(*) AS n FROM v WHERE event_type = 'checkout' AND user_id IS NOT NULL GROUP BY user_id),
t AS (SELECT COUNT(*) AS a, COUNT(*) FILTER (WHERE n = 1) AS s, COUNT(*) FILTER (WHERE n > 1) AS m FROM u)
SELECT 'Unique paid users (checkout)' AS metric, a AS count, CASE WHEN a > 0 THEN 'PASS' ELSE 'FAIL' END AS status FROM t
UNION ALL SELECT 'Users with single checkout', s, 'PASS' FROM t
UNION ALL SELECT 'Users with multiple checkouts', m, CASE WHEN m = 0 THEN 'PASS' ELSE 'REVIEW' END FROM t
