-- Reported dates without any invoice.
WITH m AS (SELECT DISTINCT report_date AS d FROM reported_revenue WHERE report_date IS NOT NULL),
t AS (SELECT COUNT(*) FILTER (WHERE d NOT IN (SELECT invoice_date FROM finance_invoices WHERE invoice_date IS NOT NULL)) AS miss,
             COUNT(*) AS tot FROM m),
p AS (SELECT *, CASE WHEN (CAST(tot AS HUGEINT)) <> 0 THEN CAST(sign(CAST(miss AS HUGEINT) * 100) * sign(CAST(tot AS HUGEINT)) * ((abs((CAST(miss AS HUGEINT) * 100) * 10) * 2 + abs(CAST(tot AS HUGEINT))) // (2 * abs(CAST(tot AS HUGEINT)))) AS DOUBLE) / 10 END AS pc FROM t)
SELECT miss AS missing_count, tot AS total_marketing_dates, pc AS missing_pct,
       CASE WHEN miss = 0 THEN 'PASS' WHEN pc <= 5 THEN 'WARNING' ELSE 'FAIL' END AS status
FROM p
