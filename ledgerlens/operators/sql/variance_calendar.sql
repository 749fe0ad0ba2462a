-- Daily variance on a calendar with banded categories.
WITH r AS (
    SELECT report_date AS date, SUM(COALESCE(reported_revenue, 0)) AS m,
           string_agg(DISTINCT channel, ', ' ORDER BY channel) AS campaigns
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date
), f AS (
    SELECT invoice_date AS date, SUM(COALESCE(actual_revenue, 0)) AS fin,
           string_agg(DISTINCT product_id, ', ' ORDER BY product_id) AS products
    FROM finance_invoices WHERE invoice_date IS NOT NULL GROUP BY invoice_date
), j AS (
    SELECT COALESCE(r.date, f.date) AS date, COALESCE(r.m, 0) AS m, COALESCE(f.fin, 0) AS fin,
           r.date IS NOT NULL AS has_r, f.date IS NOT NULL AS has_f, r.campaigns, f.products
    FROM r FULL OUTER JOIN f ON r.date = f.date
), c AS (
    SELECT *, CAST(ROUND((m - fin) * 100) AS HUGEINT) AS vc, CAST(ROUND(fin * 100) AS HUGEINT) AS fc
    FROM j
)
SELECT date,
       CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month,
       strftime(date, '%b') AS month_name,
       CAST(day(date) AS INTEGER) AS day,
       CAST(dayofweek(date) AS INTEGER) AS day_of_week,
       CAST(weekofyear(date) AS INTEGER) AS week_number,
       CAST(m AS DECIMAL(38, 2)) AS marketing_revenue,
       CAST(fin AS DECIMAL(38, 2)) AS finance_revenue,
       CAST(m - fin AS DECIMAL(38, 2)) AS variance_amount,
       CASE WHEN fc <> 0 THEN CAST(sign(vc) * sign(fc) * ((abs(vc) * 2000 + abs(fc)) // (2 * abs(fc))) AS DOUBLE) / 10
            WHEN m > 0 THEN 100.0
            ELSE 0.0 END AS variance_pct,
       CASE WHEN NOT has_r THEN 'Finance Only'
            WHEN NOT has_f THEN 'Marketing Only'
            WHEN m = fin THEN 'Matched'
            WHEN m > 1.2 * fin THEN 'Over >20%'
            WHEN m > fin THEN 'Over 0-20%'
            WHEN m < 0.8 * fin THEN 'Under >20%'
            ELSE 'Under 0-20%' END AS variance_category,
       campaigns,
       products
FROM c
ORDER BY date
