-- Converters credited to the first, the last or all channels touched before they converted.
WITH ev AS (
    SELECT event_id, ingested_at, user_id, channel,
           CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(event_time, '%Y-%m-%d')) END AS ts,
           lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type
    FROM funnel_events
), v AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM ev WHERE ts IS NOT NULL)
    WHERE rn = 1 AND user_id IS NOT NULL
), spend AS (
    SELECT channel, SUM(COALESCE(spend, 0)) AS spend FROM ad_spend WHERE date IS NOT NULL GROUP BY channel
), conv AS (
    SELECT user_id, ts, event_id FROM v WHERE event_type = 'checkout'
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts, event_id) = 1
), touch AS (
    SELECT c.user_id, s.channel,
           row_number() OVER (PARTITION BY c.user_id ORDER BY v.ts, v.event_id) AS nth,
           row_number() OVER (PARTITION BY c.user_id ORDER BY v.ts DESC, v.event_id DESC) AS nth_last
    FROM conv c JOIN v ON v.user_id = c.user_id AND (v.ts, v.event_id) <= (c.ts, c.event_id)
    JOIN spend s ON lower(s.channel) = lower(regexp_replace(v.channel, '^\s+|\s+$', '', 'g'))
), credits AS (
    SELECT channel, CAST(nth = 1 AS INT) AS f, CAST(nth_last = 1 AS INT) AS l, 0.0 AS p FROM touch
    UNION ALL
    SELECT channel, 0, 0, 1.0::DOUBLE / COUNT(*) OVER (PARTITION BY user_id) FROM (SELECT DISTINCT user_id, channel FROM touch)
    UNION ALL
    SELECT NULL, 1, 1, 1.0 FROM conv WHERE user_id NOT IN (SELECT user_id FROM touch)
), g AS (
    SELECT channel, SUM(f) AS f, SUM(l) AS l, SUM(p) AS p FROM credits GROUP BY channel
), j AS (
    SELECT s.channel, s.spend, COALESCE(f, 0) AS f, COALESCE(l, 0) AS l, COALESCE(p, 0) AS p FROM spend s LEFT JOIN g ON g.channel = s.channel
    UNION ALL SELECT NULL, 0, f, l, p FROM g WHERE channel IS NULL
)
SELECT channel, spend, f AS first_touch, l AS last_touch, CAST(p AS DOUBLE) AS linear,
       CASE WHEN f > 0 THEN CAST(spend AS DOUBLE) / f END AS first_cac,
       CASE WHEN l > 0 THEN CAST(spend AS DOUBLE) / l END AS last_cac,
       CASE WHEN p > 0 THEN CAST(spend AS DOUBLE) / p END AS linear_cac
FROM j
