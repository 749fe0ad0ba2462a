-- Date ranges of the money ledgers; spend must cover the reported period.
WITH s AS (SELECT MIN(date) AS s0, MAX(date) AS s1 FROM ad_spend),
r AS (SELECT MIN(report_date) AS r0, MAX(report_date) AS r1 FROM reported_revenue),
f AS (SELECT MIN(invoice_date) AS f0, MAX(invoice_date) AS f1 FROM finance_invoices)
SELECT 'Spend: ' || CAST(s0 AS VARCHAR) || ' to ' || CAST(s1 AS VARCHAR) AS spend_range,
       'Mkt Revenue: ' || CAST(r0 AS VARCHAR) || ' to ' || CAST(r1 AS VARCHAR) AS mkt_range,
       'Fin Revenue: ' || CAST(f0 AS VARCHAR) || ' to ' || CAST(f1 AS VARCHAR) AS fin_range,
       CASE WHEN s0 <= r0 AND s1 >= r1 THEN 'PASS' ELSE 'REVIEW' END AS status
FROM s, r, f
