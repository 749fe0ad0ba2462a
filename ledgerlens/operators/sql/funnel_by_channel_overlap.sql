-- Distinct users per stage per channel, crediting channels active on the event's day.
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
SELECT ch.channel,
       COUNT(DISTINCT CASE WHEN p.event_type = 'page_view' THEN p.user_id END) AS page_view,
       COUNT(DISTINCT CASE WHEN p.event_type = 'add_to_cart' THEN p.user_id END) AS add_to_cart,
       COUNT(DISTINCT CASE WHEN p.event_type = 'checkout' THEN p.user_id END) AS checkout,
       COUNT(DISTINCT CASE WHEN p.event_type = 'purchase' THEN p.user_id END) AS purchase
FROM (SELECT DISTINCT channel FROM ad_spend WHERE channel IS NOT NULL) ch
LEFT JOIN (SELECT a.channel, v.event_type, v.user_id FROM v JOIN (SELECT DISTINCT date, channel FROM ad_spend WHERE date IS NOT NULL) a ON v.date = a.date WHERE v.event_type IN ('page_view', 'add_to_cart', 'checkout', 'purchase') AND v.user_id IS NOT NULL) p ON p.channel = ch.channel
GROUP BY ch.channel
