-- Inflated days, uninvoiced days and outlier spend as one anomaly list.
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
), sd AS (
    SELECT date, channel, SUM(COALESCE(spend, 0)) AS s
    FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
), st AS (SELECT AVG(s) AS mu, stddev_samp(s) AS sigma FROM sd)
SELECT date, 'Revenue Inflation' AS anomaly_type,
       'Reported revenue ' || format('{:,.2f}', ROUND(CAST(CAST(ROUND((m - fin) * 100) AS HUGEINT) AS DOUBLE)
                                                  / CAST(CAST(ROUND(fin * 100) AS HUGEINT) AS DOUBLE) * 100, 2))
       || '% above invoiced' AS details,
       CASE WHEN (m - fin) > 0.5 * fin THEN 'Critical' ELSE 'High' END AS severity
FROM j WHERE fin > 0 AND (m - fin) > 0.2 * fin
UNION ALL
SELECT date, 'Missing Invoice', 'Reported revenue $' || CAST(CAST(m AS DECIMAL(38, 2)) AS VARCHAR) || ' with no invoiced revenue', 'High'
FROM j WHERE fin = 0 AND m > 0
UNION ALL
SELECT date, 'Outlier Spend', channel || ' spend $' || CAST(CAST(s AS DECIMAL(38, 2)) AS VARCHAR), 'High'
FROM sd, st WHERE CAST(s AS DOUBLE) > CAST(mu AS DOUBLE) + 2 * sigma
