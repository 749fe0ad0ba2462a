-- One-row rollup of reported revenue on dates without invoices.
WITH rd AS (
    SELECT report_date AS date, channel, SUM(COALESCE(reported_revenue, 0)) AS amt
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date, channel
), m AS (
    SELECT * FROM rd
    WHERE date NOT IN (SELECT invoice_date FROM finance_invoices WHERE invoice_date IS NOT NULL)
)
SELECT COUNT(*) AS missing_invoice_count,
       CAST(COALESCE(SUM(amt), 0) AS DECIMAL(38, 2)) AS total_unverified_revenue,
       string_agg(DISTINCT channel, ', ' ORDER BY channel) AS affected_campaigns
FROM m
