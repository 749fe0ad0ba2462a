-- Rows and columns of each stored table with a total row.
WITH t AS (
    SELECT 'ad_spend' AS dataset, COUNT(*) AS rows, 5 AS columns FROM ad_spend
    UNION ALL
    SELECT 'funnel_events' AS dataset, COUNT(*) AS rows, 8 AS columns FROM funnel_events
    UNION ALL
    SELECT 'reported_revenue' AS dataset, COUNT(*) AS rows, 6 AS columns FROM reported_revenue
    UNION ALL
    SELECT 'finance_invoices' AS dataset, COUNT(*) AS rows, 7 AS columns FROM finance_invoices
)
SELECT dataset, rows, CAST(columns AS BIGINT) AS columns FROM t
UNION ALL
SELECT 'TOTAL', SUM(rows), CAST(SUM(columns) AS BIGINT) FROM t
