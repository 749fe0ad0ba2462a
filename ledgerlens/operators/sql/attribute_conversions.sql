-- Each day's distinct converters split across channels by share of spend.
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
), sd AS (
    SELECT date, channel, SUM(COALESCE(spend, 0)) AS s
    FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
), conv AS (
    SELECT date, COUNT(DISTINCT user_id) AS c FROM v
    WHERE event_type = 'checkout' AND user_id IS NOT NULL GROUP BY date
), tot AS (
    SELECT date, SUM(s) AS t FROM sd GROUP BY date
), att AS (
    SELECT sd.date, sd.channel, sd.s, COALESCE(conv.c, 0) AS conversions,
           CASE WHEN tot.t <> 0 THEN CAST(CAST(ROUND(sd.s * 100) AS HUGEINT) AS DOUBLE)
                                     / CAST(CAST(ROUND(tot.t * 100) AS HUGEINT) AS DOUBLE) END AS share
    FROM sd JOIN tot ON sd.date = tot.date LEFT JOIN conv ON sd.date = conv.date
), a AS (
    SELECT *, CASE WHEN conversions = 0 OR share IS NULL THEN 0.0 ELSE conversions * share END AS attributed
    FROM att
)
SELECT date, channel, CAST(s AS DECIMAL(38, 2)) AS spend, CAST(conversions AS BIGINT) AS conversions,
       share AS spend_share, attributed AS attributed_conversions
FROM a
