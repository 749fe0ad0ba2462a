-- Daily counts of valid events per known stage.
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
)
SELECT date,
       COUNT(*) FILTER (WHERE event_type = 'page_view') AS page_view,
       COUNT(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_cart,
       COUNT(*) FILTER (WHERE event_type = 'checkout') AS checkout,
       COUNT(*) FILTER (WHERE event_type = 'purchase') AS purchase
FROM v WHERE event_type IN ('page_view', 'add_to_cart', 'checkout', 'purchase')
GROUP BY date ORDER BY date
