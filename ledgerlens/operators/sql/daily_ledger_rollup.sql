-- Each ledger summed per date and key.
SELECT 'spend' AS ledger, date, channel AS key,
       CAST(SUM(COALESCE(spend, 0)) AS DECIMAL(38, 2)) AS amount, COUNT(*) AS row_count
FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
UNION ALL
SELECT 'reported', report_date, channel,
       CAST(SUM(COALESCE(reported_revenue, 0)) AS DECIMAL(38, 2)), COUNT(*)
FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date, channel
UNION ALL
SELECT 'finance', invoice_date, product_id,
       CAST(SUM(COALESCE(actual_revenue, 0)) AS DECIMAL(38, 2)), COUNT(*)
FROM finance_invoices WHERE invoice_date IS NOT NULL GROUP BY invoice_date, product_id
