-- ROAS where a channel gets all invoices of each date it reported revenue on.
WITH sp AS (SELECT channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY channel), rp AS (SELECT channel, SUM(COALESCE(reported_revenue, 0)) AS m FROM reported_revenue GROUP BY channel), days AS (
    SELECT DISTINCT channel, report_date AS date FROM reported_revenue WHERE report_date IS NOT NULL
), fd AS (
    SELECT invoice_date AS date, SUM(COALESCE(actual_revenue, 0)) AS fin FROM finance_invoices GROUP BY invoice_date
), fc AS (
    SELECT days.channel, SUM(fd.fin) AS fin FROM days JOIN fd ON days.date = fd.date GROUP BY days.channel
), ch AS (
    SELECT channel FROM sp UNION SELECT channel FROM rp
)
SELECT ch.channel,
       CASE WHEN (CAST(ROUND((sp.s) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((rp.m) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((sp.s) * 100) AS HUGEINT) AS DOUBLE) END AS marketing_roas,
       CASE WHEN (CAST(ROUND((sp.s) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((fc.fin) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((sp.s) * 100) AS HUGEINT) AS DOUBLE) END AS finance_roas
FROM ch LEFT JOIN sp ON ch.channel = sp.channel LEFT JOIN rp ON ch.channel = rp.channel
     LEFT JOIN fc ON ch.channel = fc.channel
