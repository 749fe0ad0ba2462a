-- Daily reported against invoiced revenue with its category (the streamed table's final state).
WITH r AS (
    SELECT report_date AS date, SUM(COALESCE(reported_revenue, 0)) AS m FROM reported_revenue
    WHERE report_date IS NOT NULL GROUP BY report_date
), f AS (
    SELECT invoice_date AS date, SUM(COALESCE(actual_revenue, 0)) AS fin FROM finance_invoices
    WHERE invoice_date IS NOT NULL GROUP BY invoice_date
)
SELECT COALESCE(r.date, f.date) AS date,
       CAST(COALESCE(m, 0) AS DECIMAL(38, 2)) AS marketing_revenue,
       CAST(COALESCE(fin, 0) AS DECIMAL(38, 2)) AS finance_revenue,
       CAST(COALESCE(m, 0) - COALESCE(fin, 0) AS DECIMAL(38, 2)) AS variance_amount,
       CASE WHEN r.date IS NULL THEN 'FINANCE_ONLY' WHEN f.date IS NULL THEN 'MARKETING_ONLY'
            WHEN m = fin THEN 'MATCHED' WHEN m > fin THEN 'OVER_REPORTED' ELSE 'UNDER_REPORTED' END AS variance_category
FROM r FULL OUTER JOIN f ON r.date = f.date
