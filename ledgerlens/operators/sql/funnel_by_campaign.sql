-- Distinct users per stage per spend campaign, tags cleaned of pasted query strings.
WITH ev AS (
    SELECT event_id, ingested_at, user_id, channel, campaign_id,
           CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(event_time, '%Y-%m-%d')) END AS ts,
           lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type
    FROM funnel_events
), v AS (
    SELECT event_id, ts, CAST(ts AS DATE) AS date, user_id, event_type, channel, campaign_id
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
          FROM ev WHERE ts IS NOT NULL)
    WHERE rn = 1
), camp AS (
    SELECT campaign_id, string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channels
    FROM ad_spend WHERE campaign_id IS NOT NULL GROUP BY campaign_id
), p AS (
    SELECT regexp_replace(regexp_replace(v.campaign_id, '\?.*$', ''), '^\s+|\s+$', '', 'g') AS campaign_id,
           v.event_type, v.user_id
    FROM v WHERE v.event_type IN ('page_view', 'add_to_cart', 'checkout', 'purchase') AND v.user_id IS NOT NULL
)
SELECT camp.campaign_id, camp.channels,
       COUNT(DISTINCT CASE WHEN p.event_type = 'page_view' THEN p.user_id END) AS page_view,
       COUNT(DISTINCT CASE WHEN p.event_type = 'add_to_cart' THEN p.user_id END) AS add_to_cart,
       COUNT(DISTINCT CASE WHEN p.event_type = 'checkout' THEN p.user_id END) AS checkout,
       COUNT(DISTINCT CASE WHEN p.event_type = 'purchase' THEN p.user_id END) AS purchase
FROM camp LEFT JOIN p ON p.campaign_id = camp.campaign_id
GROUP BY camp.campaign_id, camp.channels
ORDER BY camp.campaign_id
