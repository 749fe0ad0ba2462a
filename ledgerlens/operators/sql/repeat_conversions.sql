-- Every checkout of users with more than one, numbered in time order.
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
), c AS (
    SELECT * FROM v WHERE event_type = 'checkout' AND user_id IS NOT NULL
), n AS (
    SELECT user_id, date AS checkout_date, ts AS checkout_time, event_id,
           CAST(row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) AS INTEGER) AS checkout_number,
           COUNT(*) OVER (PARTITION BY user_id) AS total_checkouts
    FROM c
)
SELECT *, CASE WHEN checkout_number = 1 THEN 'FIRST_CONVERSION' ELSE 'POTENTIAL_DUPLICATE' END AS attribution_status,
       'REVIEW_REQUIRED' AS review_flag
FROM n WHERE total_checkouts > 1
ORDER BY user_id, checkout_number
