-- No stage may have more users than the stage before it.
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
), st AS (
    SELECT * FROM (VALUES (1, 'page_view', 'Page View'), (2, 'add_to_cart', 'Add to Cart'),
                          (3, 'checkout', 'Checkout'), (4, 'purchase', 'Purchase')) t(stage_order, stage, label)
), cnt AS (
    SELECT st.stage_order, st.stage, st.label, COUNT(DISTINCT v.user_id) AS users, COUNT(*) AS events
    FROM v JOIN st ON v.event_type = st.stage GROUP BY st.stage_order, st.stage, st.label
), nb AS (
    SELECT *, FIRST_VALUE(users) OVER (ORDER BY stage_order) AS top,
           LAG(users) OVER (ORDER BY stage_order) AS prev FROM cnt
)
SELECT CAST(stage_order AS INTEGER) AS stage_order, stage AS funnel_stage, users AS unique_users,
       CASE WHEN (CAST(top AS HUGEINT)) <> 0 THEN CAST(sign(CAST(users AS HUGEINT) * 100) * sign(CAST(top AS HUGEINT)) * ((abs((CAST(users AS HUGEINT) * 100) * 10) * 2 + abs(CAST(top AS HUGEINT))) // (2 * abs(CAST(top AS HUGEINT)))) AS DOUBLE) / 10 END AS pct_of_top,
       CASE WHEN prev IS NULL THEN 100.0 ELSE CASE WHEN (CAST(prev AS HUGEINT)) <> 0 THEN CAST(sign(CAST(users AS HUGEINT) * 100) * sign(CAST(prev AS HUGEINT)) * ((abs((CAST(users AS HUGEINT) * 100) * 10) * 2 + abs(CAST(prev AS HUGEINT))) // (2 * abs(CAST(prev AS HUGEINT)))) AS DOUBLE) / 10 END END AS stage_conversion,
       CASE WHEN prev IS NOT NULL AND users > prev THEN 'FAIL' ELSE 'PASS' END AS status
FROM nb ORDER BY stage_order
