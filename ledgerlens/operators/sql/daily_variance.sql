-- Daily reported minus invoiced revenue, running total, percent of finance and category.
WITH r AS (
    SELECT report_date AS date,
           SUM(COALESCE(reported_revenue, 0)) AS m,
           string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channels
    FROM reported_revenue
    WHERE report_date IS NOT NULL
    GROUP BY report_date
), f AS (
    SELECT invoice_date AS date,
           SUM(COALESCE(actual_revenue, 0)) AS fin,
           string_agg(DISTINCT product_id, ', ' ORDER BY product_id) AS products
    FROM finance_invoices
    WHERE invoice_date IS NOT NULL
    GROUP BY invoice_date
), j AS (
    SELECT COALESCE(r.date, f.date) AS date,
           COALESCE(r.m, 0) AS m,
           COALESCE(f.fin, 0) AS fin,
           r.date IS NOT NULL AS has_r,
           f.date IS NOT NULL AS has_f,
           r.channels,
           f.products
    FROM r FULL OUTER JOIN f ON r.date = f.date
), c AS (
    SELECT *, CAST(ROUND(m * 100) AS HUGEINT) AS mc, CAST(ROUND(fin * 100) AS HUGEINT) AS fc
    FROM j
)
SELECT date,
       CAST(m AS DECIMAL(38, 2)) AS marketing_revenue,
       CAST(fin AS DECIMAL(38, 2)) AS finance_revenue,
       CAST(m - fin AS DECIMAL(38, 2)) AS variance_amount,
       CAST(SUM(m - fin) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(38, 2)) AS cumulative_variance,
       CASE WHEN fc <> 0 THEN
           CAST(sign(mc - fc) * sign(fc)
                * ((abs(mc - fc) * 20000 + abs(fc)) // (2 * abs(fc))) AS DOUBLE) / 100
       END AS variance_pct,
       CASE WHEN NOT has_r THEN 'FINANCE_ONLY'
            WHEN NOT has_f THEN 'MARKETING_ONLY'
            WHEN m = fin THEN 'MATCHED'
            WHEN m > fin THEN 'OVER_REPORTED'
            ELSE 'UNDER_REPORTED' END AS variance_category,
       channels AS campaigns_active,
       products AS products_sold
FROM c
ORDER BY date
