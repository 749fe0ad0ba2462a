-- Days with reported revenue more than 20% above positive invoiced revenue.
WITH r AS (
    SELECT report_date AS date, SUM(COALESCE(reported_revenue, 0)) AS m,
           string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channels
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date
), f AS (
    SELECT invoice_date AS date, SUM(COALESCE(actual_revenue, 0)) AS fin
    FROM finance_invoices WHERE invoice_date IS NOT NULL GROUP BY invoice_date
), j AS (
    SELECT COALESCE(r.date, f.date) AS date, COALESCE(r.m, 0) AS m, COALESCE(f.fin, 0) AS fin, r.channels
    FROM r FULL OUTER JOIN f ON r.date = f.date
)
SELECT date, CAST(m AS DECIMAL(38, 2)) AS mkt_revenue, CAST(fin AS DECIMAL(38, 2)) AS fin_revenue,
       CAST(CAST(ROUND((m - fin) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND(fin * 100) AS HUGEINT) AS DOUBLE) AS variance,
       CASE WHEN (m - fin) > 0.5 * fin THEN 'Critical' ELSE 'High' END AS severity
FROM j
WHERE fin > 0 AND (m - fin) > 0.2 * fin
ORDER BY date
