-- Per channel scorecard of spend, revenue, ROAS, attributed conversions and tiers.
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
), rd AS (
    SELECT channel, SUM(rev) AS rev, COUNT(*) AS n FROM (
        SELECT report_date, channel, SUM(COALESCE(reported_revenue, 0)) AS rev FROM reported_revenue GROUP BY report_date, channel
    ) GROUP BY channel
), j AS (
    SELECT g.*, COALESCE(rd.rev, 0) AS rev, rd.n AS rdays FROM g LEFT JOIN rd ON g.channel = rd.channel
)
SELECT channel, CAST(total AS DECIMAL(38, 2)) AS total_spend, days AS active_days,
       CASE WHEN CAST(days AS HUGEINT) <> 0 THEN CAST(CAST(sign(CAST(ROUND((total) * 100) AS HUGEINT)) * ((abs(CAST(ROUND((total) * 100) AS HUGEINT)) * 2 + CAST(days AS HUGEINT)) // (2 * CAST(days AS HUGEINT))) AS DECIMAL(38, 2)) * 0.01 AS DECIMAL(38, 2)) END AS avg_daily_spend,
       CAST(rev AS DECIMAL(38, 2)) AS marketing_revenue,
       COALESCE(CASE WHEN CAST(rdays AS HUGEINT) <> 0 THEN CAST(CAST(sign(CAST(ROUND((rev) * 100) AS HUGEINT)) * ((abs(CAST(ROUND((rev) * 100) AS HUGEINT)) * 2 + CAST(rdays AS HUGEINT)) // (2 * CAST(rdays AS HUGEINT))) AS DECIMAL(38, 2)) * 0.01 AS DECIMAL(38, 2)) END, CAST(0 AS DECIMAL(38, 2))) AS avg_daily_revenue,
       CASE WHEN (CAST(ROUND((total) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((rev) * 100) AS HUGEINT)) * sign(CAST(ROUND((total) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((rev) * 100) AS HUGEINT)) * 100) * 2 + abs(CAST(ROUND((total) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((total) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END AS roas,
       ROUND(att, 2) AS attributed_conversions,
       CASE WHEN att > 0 THEN ROUND(CAST(total AS DOUBLE) / att, 2) END AS cost_per_acquisition,
       CAST(rev - total AS DECIMAL(38, 2)) AS gross_profit,
       CASE WHEN (total > 0 AND rev >= 2.5 * total) OR (total < 0 AND rev <= 2.5 * total) THEN 'TIER_1_STAR' WHEN (total > 0 AND rev >= 1.5 * total) OR (total < 0 AND rev <= 1.5 * total) THEN 'TIER_2_GOOD' WHEN (total > 0 AND rev >= 1 * total) OR (total < 0 AND rev <= 1 * total) THEN 'TIER_3_BREAK_EVEN' ELSE 'TIER_4_UNDERPERFORMING' END AS performance_tier,
       CASE WHEN (total > 0 AND rev >= 2 * total) OR (total < 0 AND rev <= 2 * total) THEN 'INCREASE_BUDGET' WHEN (total > 0 AND rev >= 1 * total) OR (total < 0 AND rev <= 1 * total) THEN 'MAINTAIN_BUDGET' ELSE 'REDUCE_BUDGET' END AS budget_recommendation
FROM j
ORDER BY roas DESC NULLS LAST, channel
