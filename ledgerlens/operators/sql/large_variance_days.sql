-- Days whose sides differ by more than 30% of finance.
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
SELECT date, channels AS entity, CAST(abs(m - fin) AS DECIMAL(38, 2)) AS amount
FROM j WHERE fin > 0 AND abs(m - fin) > 0.3 * fin
ORDER BY date
