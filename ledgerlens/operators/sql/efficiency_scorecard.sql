-- Composite efficiency score per channel.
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
)
SELECT channel, days AS active_days, CAST(total AS DECIMAL(38, 2)) AS total_spend, att AS attributed_conversions, cac,
       CASE WHEN cac <= 100 THEN 'Excellent' WHEN cac <= 150 THEN 'Acceptable' ELSE 'High' END AS cac_status,
       CAST(m AS DECIMAL(38, 2)) AS marketing_revenue, alloc AS finance_revenue, mroas AS marketing_roas, froas AS finance_roas,
       mroas - froas AS roas_gap, cac_score, roas_score, score AS efficiency_score,
       CASE WHEN score >= 80 THEN 'Tier 1 - Star' WHEN score >= 60 THEN 'Tier 2 - Good' WHEN score >= 40 THEN 'Tier 3 - Average' ELSE 'Tier 4 - Underperform' END AS performance_tier,
       CASE WHEN froas >= 1.5 AND cac <= 120 THEN 'INCREASE' WHEN froas >= 1 THEN 'MAINTAIN' ELSE 'REDUCE' END AS budget_recommendation
FROM es
