-- Daily variance where a zero amount counts as an absent side; percent falls back to 100.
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
    SELECT *, CAST(ROUND((m - fin) * 100) AS HUGEINT) AS vc, CAST(ROUND(fin * 100) AS HUGEINT) AS fc
    FROM j
)
SELECT date,
       CAST(m AS DECIMAL(38, 2)) AS marketing_revenue,
       CAST(fin AS DECIMAL(38, 2)) AS finance_revenue,
       CAST(m - fin AS DECIMAL(38, 2)) AS variance,
       CASE WHEN fin > 0 THEN CAST(sign(vc) * ((abs(vc) * 2000 + fc) // (2 * fc)) AS DOUBLE) / 10
            WHEN m > 0 THEN 100.0
            ELSE 0.0 END AS variance_pct,
       CAST(SUM(m - fin) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38, 2)) AS cumulative_variance,
       CASE WHEN m = 0 AND fin > 0 THEN 'Finance Only'
            WHEN fin = 0 AND m > 0 THEN 'Marketing Only'
            WHEN m > fin THEN 'Over-reported'
            WHEN m < fin THEN 'Under-reported'
            ELSE 'Matched' END AS category
FROM c
ORDER BY date
