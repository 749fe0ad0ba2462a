-- Full-credit acquisition cost: converters count for every channel active that day.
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
    SELECT DISTINCT date, user_id FROM v WHERE event_type = 'checkout' AND user_id IS NOT NULL
), active AS (
    SELECT DISTINCT date, channel FROM ad_spend WHERE date IS NOT NULL
), cust AS (
    SELECT a.channel, COUNT(DISTINCT c.user_id) AS customers
    FROM conv c JOIN active a ON c.date = a.date GROUP BY a.channel
), tot AS (
    SELECT channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY channel
)
SELECT cust.channel, CAST(tot.s AS DOUBLE) / customers AS cac, customers
FROM cust JOIN tot ON cust.channel = tot.channel
WHERE customers > 0
