-- Eight formatted headline metrics.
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
SELECT * FROM (
    SELECT 1 AS sort_order, 'Total Marketing Spend' AS metric_name, CASE WHEN ROUND(CAST(sp AS DECIMAL(38, 2)), 2) < 0 THEN '$-' ELSE '$' END || format('{:,.2f}', abs(ROUND(CAST(sp AS DECIMAL(38, 2)), 2))) AS metric_value, CAST(ch AS VARCHAR) || ' campaigns' AS metric_context FROM x
    UNION ALL SELECT 2, 'Marketing Reported Revenue', CASE WHEN ROUND(CAST(rep AS DECIMAL(38, 2)), 2) < 0 THEN '$-' ELSE '$' END || format('{:,.2f}', abs(ROUND(CAST(rep AS DECIMAL(38, 2)), 2))), CAST(rdays AS VARCHAR) || ' days' FROM x
    UNION ALL SELECT 3, 'Finance Verified Revenue', CASE WHEN ROUND(CAST(fin AS DECIMAL(38, 2)), 2) < 0 THEN '$-' ELSE '$' END || format('{:,.2f}', abs(ROUND(CAST(fin AS DECIMAL(38, 2)), 2))), CAST(prods AS VARCHAR) || ' products' FROM x
    UNION ALL SELECT 4, 'Revenue Discrepancy', CASE WHEN ROUND(CAST(rep - fin AS DECIMAL(38, 2)), 2) < 0 THEN '$-' ELSE '$' END || format('{:,.2f}', abs(ROUND(CAST(rep - fin AS DECIMAL(38, 2)), 2))), printf('%.1f', CASE WHEN (CAST(ROUND((fin) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((rep - fin) * 100) AS HUGEINT) * 100) * sign(CAST(ROUND((fin) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((rep - fin) * 100) AS HUGEINT) * 100) * 10) * 2 + abs(CAST(ROUND((fin) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((fin) * 100) AS HUGEINT)))) AS DOUBLE) / 10 END) || '% variance' FROM x
    UNION ALL SELECT 5, 'Marketing ROAS', printf('%.2f', CASE WHEN (CAST(ROUND((sp) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((rep) * 100) AS HUGEINT)) * sign(CAST(ROUND((sp) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((rep) * 100) AS HUGEINT)) * 100) * 2 + abs(CAST(ROUND((sp) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((sp) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END) || 'x', 'Marketing reported' FROM x
    UNION ALL SELECT 6, 'Finance-Adjusted ROAS', printf('%.2f', CASE WHEN (CAST(ROUND((sp) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((fin) * 100) AS HUGEINT)) * sign(CAST(ROUND((sp) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((fin) * 100) AS HUGEINT)) * 100) * 2 + abs(CAST(ROUND((sp) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((sp) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END) || 'x', 'Actual verified' FROM x
    UNION ALL SELECT 7, 'Total Conversions', CAST(conv AS VARCHAR), 'Unique checkout users' FROM x
    UNION ALL SELECT 8, 'Overall Conversion Rate', printf('%.1f', CASE WHEN (CAST(top AS HUGEINT)) <> 0 THEN CAST(sign(CAST(conv AS HUGEINT) * 100) * sign(CAST(top AS HUGEINT)) * ((abs((CAST(conv AS HUGEINT) * 100) * 10) * 2 + abs(CAST(top AS HUGEINT))) // (2 * abs(CAST(top AS HUGEINT)))) AS DOUBLE) / 10 END) || '%', 'Page view to checkout' FROM x
) ORDER BY sort_order
