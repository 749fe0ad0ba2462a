-- Date span of each ledger against the audit period.
WITH r AS (
    SELECT 'ad_spend' AS source_table, MIN(date) AS min_date, MAX(date) AS max_date FROM ad_spend
    UNION ALL
    SELECT 'funnel_events' AS source_table, MIN(CAST(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), try_strptime(event_time, '%Y-%m-%d')) END AS DATE)) AS min_date, MAX(CAST(CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), try_strptime(event_time, '%Y-%m-%d')) END AS DATE)) AS max_date FROM funnel_events
    UNION ALL
    SELECT 'reported_revenue' AS source_table, MIN(report_date) AS min_date, MAX(report_date) AS max_date FROM reported_revenue
    UNION ALL
    SELECT 'finance_invoices' AS source_table, MIN(invoice_date) AS min_date, MAX(invoice_date) AS max_date FROM finance_invoices
)
SELECT source_table, min_date, max_date, CAST(datediff('day', min_date, max_date) + 1 AS INTEGER) AS date_range_days,
       CASE WHEN min_date >= DATE '2024-01-01' AND max_date <= DATE '2024-06-30' THEN 'PASS' ELSE 'REVIEW' END AS status
FROM r
