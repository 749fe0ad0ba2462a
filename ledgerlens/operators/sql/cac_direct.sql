-- Spend over distinct converters whose own events carry the channel tag.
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
), tot AS (
    SELECT channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY channel
), chans AS (
    SELECT DISTINCT channel FROM ad_spend WHERE channel IS NOT NULL
), cust AS (
    SELECT ch.channel, COUNT(DISTINCT v.user_id) AS customers
    FROM v JOIN chans ch ON lower(regexp_replace(v.channel, '^\s+|\s+$', '', 'g')) = lower(ch.channel)
    WHERE v.event_type = 'checkout' AND v.user_id IS NOT NULL
    GROUP BY ch.channel
)
SELECT tot.channel, CAST(tot.s AS DECIMAL(38, 2)) AS spend, COALESCE(customers, 0) AS customers,
       CASE WHEN COALESCE(customers, 0) > 0 THEN CAST(tot.s AS DOUBLE) / customers END AS cac
FROM tot LEFT JOIN cust ON tot.channel = cust.channel
