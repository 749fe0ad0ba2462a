-- One-row highlights from the efficiency scorecard and the funnel losses.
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
), g AS (
    SELECT channel, SUM(s) AS total, COUNT(*) AS days, SUM(attributed) AS att FROM a GROUP BY channel
), c AS (
    SELECT *, CASE WHEN att <> 0 THEN CAST(total AS DOUBLE) / att END AS cac FROM g
), rp AS (
    SELECT channel, SUM(COALESCE(reported_revenue, 0)) AS m FROM reported_revenue GROUP BY channel
), tt AS (
    SELECT CAST(ROUND((SUM(total)) * 100) AS HUGEINT) AS tc, (SELECT CAST(ROUND((COALESCE(SUM(COALESCE(actual_revenue, 0)), 0)) * 100) AS HUGEINT) FROM finance_invoices) AS fc FROM g
), e AS (
    SELECT c.*, COALESCE(rp.m, 0) AS m,
           CASE WHEN (tt.tc * 100) <> 0 THEN CAST(CAST(ROUND((c.total) * 100) AS HUGEINT) * tt.fc AS DOUBLE) / CAST(tt.tc * 100 AS DOUBLE) END AS alloc,
           CASE WHEN (CAST(ROUND((c.total) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((COALESCE(rp.m, 0)) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((c.total) * 100) AS HUGEINT) AS DOUBLE) END AS mroas,
           CASE WHEN CAST(ROUND((c.total) * 100) AS HUGEINT) <> 0 THEN CASE WHEN (tt.tc) <> 0 THEN CAST(tt.fc AS DOUBLE) / CAST(tt.tc AS DOUBLE) END END AS froas
    FROM c LEFT JOIN rp ON c.channel = rp.channel, tt
), sc AS (
    SELECT *,
           CASE WHEN MAX(cac) OVER () <> 0 THEN 100.0 - 100.0 * cac / MAX(cac) OVER () END AS cac_score,
           CASE WHEN MAX(froas) OVER () <> 0 THEN 100.0 * froas / MAX(froas) OVER () END AS roas_score
    FROM e
), es AS (
    SELECT *, ROUND((cac_score + roas_score) / 2, 1) AS score FROM sc
), st AS (
    SELECT * FROM (VALUES (1, 'page_view', 'Page View'), (2, 'add_to_cart', 'Add to Cart'),
                          (3, 'checkout', 'Checkout'), (4, 'purchase', 'Purchase')) t(stage_order, stage, label)
), cnt AS (
    SELECT st.stage_order, st.stage, st.label, COUNT(DISTINCT v.user_id) AS users, COUNT(*) AS events
    FROM v JOIN st ON v.event_type = st.stage GROUP BY st.stage_order, st.stage, st.label
), nb AS (
    SELECT *, FIRST_VALUE(users) OVER (ORDER BY stage_order) AS top,
           LAG(users) OVER (ORDER BY stage_order) AS prev FROM cnt
), fl AS (
    SELECT CAST(stage_order AS INTEGER) AS stage_order, label AS stage_label, stage AS stage_code,
       users AS unique_users, events AS total_events,
       CASE WHEN (CAST(top AS HUGEINT)) <> 0 THEN CAST(sign(CAST(users AS HUGEINT) * 100) * sign(CAST(top AS HUGEINT)) * ((abs((CAST(users AS HUGEINT) * 100) * 10) * 2 + abs(CAST(top AS HUGEINT))) // (2 * abs(CAST(top AS HUGEINT)))) AS DOUBLE) / 10 END AS pct_of_top,
       CASE WHEN prev IS NULL THEN 100.0 ELSE CASE WHEN (CAST(prev AS HUGEINT)) <> 0 THEN CAST(sign(CAST(users AS HUGEINT) * 100) * sign(CAST(prev AS HUGEINT)) * ((abs((CAST(users AS HUGEINT) * 100) * 10) * 2 + abs(CAST(prev AS HUGEINT))) // (2 * abs(CAST(prev AS HUGEINT)))) AS DOUBLE) / 10 END END AS stage_conversion_rate,
       CASE WHEN prev IS NULL THEN 0.0 ELSE CASE WHEN (CAST(prev AS HUGEINT)) <> 0 THEN CAST(sign(CAST(prev - users AS HUGEINT) * 100) * sign(CAST(prev AS HUGEINT)) * ((abs((CAST(prev - users AS HUGEINT) * 100) * 10) * 2 + abs(CAST(prev AS HUGEINT))) // (2 * abs(CAST(prev AS HUGEINT)))) AS DOUBLE) / 10 END END AS drop_off_rate,
       CASE WHEN prev IS NULL THEN 0 ELSE prev - users END AS users_lost,
       CASE WHEN prev IS NOT NULL AND prev > 0 AND (prev - users) * 10 > 3 * prev THEN 'Yes' ELSE 'No' END AS is_bottleneck
FROM nb
), best AS (
    SELECT channel, score FROM es WHERE score IS NOT NULL ORDER BY score DESC, channel LIMIT 1
), worst AS (
    SELECT channel, score FROM es WHERE score IS NOT NULL ORDER BY score ASC, channel LIMIT 1
), bn AS (
    SELECT stage_label, drop_off_rate FROM fl WHERE drop_off_rate IS NOT NULL
    ORDER BY drop_off_rate DESC, stage_order LIMIT 1
)
SELECT (SELECT channel FROM best) AS best_channel, (SELECT score FROM best) AS best_score,
       (SELECT channel FROM worst) AS worst_channel, (SELECT score FROM worst) AS worst_score,
       (SELECT AVG(cac) FROM es) AS avg_cac,
       (SELECT pct_of_top FROM fl ORDER BY stage_order DESC LIMIT 1) AS overall_conversion_pct,
       (SELECT stage_label FROM bn) AS bottleneck_stage, (SELECT drop_off_rate FROM bn) AS bottleneck_drop
