-- Whole-period gap relative to finance, graded.
WITH t AS (
    SELECT (SELECT COALESCE(SUM(reported_revenue), 0) FROM reported_revenue) AS rep,
           (SELECT COALESCE(SUM(actual_revenue), 0) FROM finance_invoices) AS fin
)
SELECT CASE WHEN (CAST(ROUND((fin) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((abs(rep - fin)) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((fin) * 100) AS HUGEINT) AS DOUBLE) END AS ratio,
       CASE WHEN fin > 0 AND abs(rep - fin) <= 0.05 * fin THEN 'PASS'
            WHEN fin < 0 AND abs(rep - fin) >= 0.05 * fin THEN 'PASS'
            WHEN fin > 0 AND abs(rep - fin) <= 0.20 * fin THEN 'WARNING'
            WHEN fin < 0 AND abs(rep - fin) >= 0.20 * fin THEN 'WARNING'
            ELSE 'FAIL' END AS status
FROM t
