-- Summary of the end-to-end reconciliation report.
WITH d AS (
    SELECT COALESCE(r.date, f.date) AS date, COALESCE(m, 0) AS m, COALESCE(fin, 0) AS fin
    FROM (SELECT report_date AS date, SUM(COALESCE(reported_revenue, 0)) AS m FROM reported_revenue GROUP BY report_date) r
    FULL OUTER JOIN (SELECT invoice_date AS date, SUM(COALESCE(actual_revenue, 0)) AS fin FROM finance_invoices GROUP BY invoice_date) f
    ON r.date = f.date
), sd AS (
    SELECT date, channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
), st AS (SELECT AVG(s) AS mu, stddev_samp(s) AS sigma FROM sd),
t AS (
    SELECT (SELECT COALESCE(SUM(spend), 0) FROM ad_spend WHERE date IS NOT NULL) AS sp,
           (SELECT COALESCE(SUM(actual_revenue), 0) FROM finance_invoices) AS fi,
           (SELECT COUNT(*) FROM d WHERE fin > 0 AND m - fin > 0.2 * fin)
           + (SELECT COUNT(*) FROM d WHERE fin = 0 AND m > 0)
           + (SELECT COUNT(*) FROM sd, st WHERE CAST(s AS DOUBLE) > CAST(mu AS DOUBLE) + 2 * sigma) AS n
)
SELECT CAST(sp AS DECIMAL(38, 2)) AS total_spend, CAST(fi AS DECIMAL(38, 2)) AS total_finance_revenue,
       CASE WHEN CAST(ROUND((sp) * 100) AS HUGEINT) <> 0 THEN CAST(CAST(ROUND((fi) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((sp) * 100) AS HUGEINT) AS DOUBLE) END AS overall_finance_roas,
       n AS total_anomalies_detected
FROM t
