-- Days and totals per value-based daily variance category.
WITH r AS (
    SELECT report_date AS date, SUM(COALESCE(reported_revenue, 0)) AS m
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date
), f AS (
    SELECT invoice_date AS date, SUM(COALESCE(actual_revenue, 0)) AS fin
    FROM finance_invoices WHERE invoice_date IS NOT NULL GROUP BY invoice_date
), j AS (
    SELECT COALESCE(r.date, f.date) AS date, COALESCE(r.m, 0) AS m, COALESCE(f.fin, 0) AS fin
    FROM r FULL OUTER JOIN f ON r.date = f.date
), c AS (
    SELECT *,
           CASE WHEN m = 0 AND fin > 0 THEN 'Finance Only'
                WHEN fin = 0 AND m > 0 THEN 'Marketing Only'
                WHEN m > fin THEN 'Over-reported'
                WHEN m < fin THEN 'Under-reported'
                ELSE 'Matched' END AS category
    FROM j
)
SELECT category,
       COUNT(*) AS days,
       CAST(SUM(m - fin) AS DECIMAL(38, 2)) AS total_variance,
       CAST(SUM(m) AS DECIMAL(38, 2)) AS marketing_revenue,
       CAST(SUM(fin) AS DECIMAL(38, 2)) AS finance_revenue
FROM c
GROUP BY category
ORDER BY category
