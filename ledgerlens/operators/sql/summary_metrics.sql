-- One row of numeric headline KPIs.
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
), x AS (
    SELECT (SELECT COALESCE(SUM(COALESCE(spend, 0)), 0) FROM ad_spend WHERE date IS NOT NULL) AS sp,
           (SELECT COUNT(DISTINCT channel) FROM ad_spend WHERE date IS NOT NULL) AS ch,
           (SELECT COALESCE(SUM(COALESCE(reported_revenue, 0)), 0) FROM reported_revenue) AS rep,
           (SELECT COUNT(DISTINCT report_date) FROM reported_revenue) AS rdays,
           (SELECT COALESCE(SUM(COALESCE(actual_revenue, 0)), 0) FROM finance_invoices) AS fin,
           (SELECT COUNT(DISTINCT product_id) FROM finance_invoices) AS prods,
           (SELECT COUNT(DISTINCT user_id) FROM v WHERE user_id IS NOT NULL) AS users,
           (SELECT COUNT(DISTINCT user_id) FROM v WHERE user_id IS NOT NULL AND event_type = 'checkout') AS conv,
           (SELECT COUNT(DISTINCT user_id) FROM v WHERE user_id IS NOT NULL AND event_type = 'page_view') AS top
)
SELECT CAST(sp AS DECIMAL(38, 2)) AS total_marketing_spend, CAST(rep AS DECIMAL(38, 2)) AS total_marketing_revenue,
       CAST(fin AS DECIMAL(38, 2)) AS total_finance_revenue, CAST(rep - fin AS DECIMAL(38, 2)) AS revenue_variance,
       CASE WHEN (CAST(ROUND((fin) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((rep - fin) * 100) AS HUGEINT) * 100 AS DOUBLE) / CAST(CAST(ROUND((fin) * 100) AS HUGEINT) AS DOUBLE) END AS revenue_variance_pct,
       CASE WHEN (CAST(ROUND((sp) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((rep) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((sp) * 100) AS HUGEINT) AS DOUBLE) END AS overall_marketing_roas,
       CASE WHEN (CAST(ROUND((sp) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((fin) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((sp) * 100) AS HUGEINT) AS DOUBLE) END AS overall_finance_roas,
       CASE WHEN (CAST(ROUND((sp) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((rep - fin) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((sp) * 100) AS HUGEINT) AS DOUBLE) END AS roas_gap,
       conv AS total_conversions,
       CASE WHEN (CAST(conv AS HUGEINT) * 100) <> 0 THEN CAST(CAST(ROUND((sp) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(conv AS HUGEINT) * 100 AS DOUBLE) END AS overall_cac,
       CASE WHEN (CAST(users AS HUGEINT)) <> 0 THEN CAST(CAST(conv AS HUGEINT) * 100 AS DOUBLE) / CAST(CAST(users AS HUGEINT) AS DOUBLE) END AS conversion_rate,
       DATE '2024-07-01' AS analysis_date
FROM x
