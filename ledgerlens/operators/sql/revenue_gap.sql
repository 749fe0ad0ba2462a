-- Control totals of the stored tables and the gap as a percent of reported revenue.
WITH t AS (
    SELECT (SELECT COALESCE(SUM(COALESCE(spend, 0)), 0) FROM ad_spend) AS s,
           (SELECT COALESCE(SUM(COALESCE(reported_revenue, 0)), 0) FROM reported_revenue) AS m,
           (SELECT COALESCE(SUM(COALESCE(actual_revenue, 0)), 0) FROM finance_invoices) AS fin
), c AS (
    SELECT *, CAST(ROUND((m - fin) * 100) AS HUGEINT) AS gc, CAST(ROUND(m * 100) AS HUGEINT) AS mc FROM t
)
SELECT CAST(s AS DECIMAL(38, 2)) AS spend,
       CAST(m AS DECIMAL(38, 2)) AS reported,
       CAST(fin AS DECIMAL(38, 2)) AS actual,
       CASE WHEN mc <> 0 THEN CAST(sign(gc) * sign(mc) * ((abs(gc) * 2000 + abs(mc)) // (2 * abs(mc))) AS DOUBLE) / 10 END
           AS gap_pct
FROM c
