-- Checkouts paired with same-day reported channel revenue, users with several pairs.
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
), rd AS (
    SELECT report_date AS date, channel, SUM(COALESCE(reported_revenue, 0)) AS rev, COUNT(*) AS n
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date, channel
), c AS (
    SELECT user_id, ts, date FROM v WHERE event_type = 'checkout' AND user_id IS NOT NULL
), p AS (
    SELECT c.user_id, c.ts, c.date, rd.channel, rd.rev, COUNT(*) OVER (PARTITION BY c.user_id) AS match_count
    FROM c JOIN rd ON c.date = rd.date
)
SELECT user_id, ts, date, channel, CAST(rev AS DECIMAL(38, 2)) AS revenue, match_count, 'Medium' AS severity
FROM p WHERE match_count > 1
