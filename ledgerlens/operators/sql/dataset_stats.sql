-- Nine formatted headline statistics.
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
), sd AS (SELECT date, channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel), x AS (
    SELECT (SELECT COALESCE(SUM(COALESCE(spend, 0)), 0) FROM ad_spend WHERE date IS NOT NULL) AS st,
           (SELECT COUNT(DISTINCT channel) FROM ad_spend WHERE date IS NOT NULL) AS ch,
           (SELECT SUM(s) FROM sd) AS sdt, (SELECT COUNT(*) FROM sd) AS sdn,
           (SELECT COUNT(*) FROM v) AS ev, (SELECT COUNT(DISTINCT user_id) FROM v) AS us,
           (SELECT COUNT(DISTINCT user_id) FROM v WHERE event_type = 'checkout') AS cv,
           (SELECT COALESCE(SUM(reported_revenue), 0) FROM reported_revenue) AS rep,
           (SELECT COALESCE(SUM(actual_revenue), 0) FROM finance_invoices) AS fin
)
SELECT * FROM (
    SELECT 'Marketing Spend' AS dataset, 'Total Spend' AS metric, CASE WHEN ROUND(CAST(st AS DECIMAL(38, 2)), 0) < 0 THEN '$-' ELSE '$' END || format('{:,.0f}', abs(ROUND(CAST(st AS DECIMAL(38, 2)), 0))) AS value, 'Sum of dated spend rows' AS details FROM x
    UNION ALL SELECT 'Marketing Spend', 'Avg Daily Spend', CASE WHEN sdn > 0 THEN CASE WHEN ROUND(CAST(CAST(sign(CAST(ROUND((sdt) * 100) AS HUGEINT)) * ((abs(CAST(ROUND((sdt) * 100) AS HUGEINT)) * 2 + CAST(sdn AS HUGEINT) * 100) // (2 * CAST(sdn AS HUGEINT) * 100)) AS DECIMAL(38, 2)) AS DECIMAL(38, 2)), 0) < 0 THEN '$-' ELSE '$' END || format('{:,.0f}', abs(ROUND(CAST(CAST(sign(CAST(ROUND((sdt) * 100) AS HUGEINT)) * ((abs(CAST(ROUND((sdt) * 100) AS HUGEINT)) * 2 + CAST(sdn AS HUGEINT) * 100) // (2 * CAST(sdn AS HUGEINT) * 100)) AS DECIMAL(38, 2)) AS DECIMAL(38, 2)), 0))) END, 'Mean spend per day and channel' FROM x
    UNION ALL SELECT 'Marketing Spend', 'Campaigns', CAST(ch AS VARCHAR), 'Distinct channels with spend' FROM x
    UNION ALL SELECT 'Funnel Events', 'Total Events', format('{:,d}', ev), 'Valid events, redeliveries dropped' FROM x
    UNION ALL SELECT 'Funnel Events', 'Unique Users', CAST(us AS VARCHAR), 'Distinct known users' FROM x
    UNION ALL SELECT 'Funnel Events', 'Converted Users', CAST(cv AS VARCHAR), 'Distinct users with a checkout' FROM x
    UNION ALL SELECT 'Revenue (Marketing)', 'Total Revenue', CASE WHEN ROUND(CAST(rep AS DECIMAL(38, 2)), 0) < 0 THEN '$-' ELSE '$' END || format('{:,.0f}', abs(ROUND(CAST(rep AS DECIMAL(38, 2)), 0))), 'Reported by the attribution platform' FROM x
    UNION ALL SELECT 'Revenue (Finance)', 'Total Revenue', CASE WHEN ROUND(CAST(fin AS DECIMAL(38, 2)), 0) < 0 THEN '$-' ELSE '$' END || format('{:,.0f}', abs(ROUND(CAST(fin AS DECIMAL(38, 2)), 0))), 'Invoiced by the billing system' FROM x
    UNION ALL SELECT 'VARIANCE', 'Revenue Gap', CASE WHEN ROUND(CAST(rep - fin AS DECIMAL(38, 2)), 0) < 0 THEN '$-' ELSE '$' END || format('{:,.0f}', abs(ROUND(CAST(rep - fin AS DECIMAL(38, 2)), 0))), 'Reported minus invoiced' FROM x
)
