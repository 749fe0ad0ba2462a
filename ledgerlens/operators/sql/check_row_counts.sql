-- Stored row counts against the expected bounds.
SELECT 'ad_spend' AS table_name, COUNT(*) AS row_count, CAST(58 AS BIGINT) AS expected_count, CASE WHEN COUNT(*) BETWEEN 58 AND 60 THEN 'PASS' ELSE 'FAIL' END AS status FROM ad_spend
UNION ALL
SELECT 'funnel_events' AS table_name, COUNT(*) AS row_count, CAST(145 AS BIGINT) AS expected_count, CASE WHEN COUNT(*) BETWEEN 145 AND 150 THEN 'PASS' ELSE 'FAIL' END AS status FROM funnel_events
UNION ALL
SELECT 'reported_revenue' AS table_name, COUNT(*) AS row_count, CAST(35 AS BIGINT) AS expected_count, CASE WHEN COUNT(*) BETWEEN 35 AND 37 THEN 'PASS' ELSE 'FAIL' END AS status FROM reported_revenue
UNION ALL
SELECT 'finance_invoices' AS table_name, COUNT(*) AS row_count, CAST(24 AS BIGINT) AS expected_count, CASE WHEN COUNT(*) BETWEEN 24 AND 26 THEN 'PASS' ELSE 'FAIL' END AS status FROM finance_invoices
