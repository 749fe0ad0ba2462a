-- Whole-period totals, gap as a percent of finance and its direction.
WITH t AS (
    SELECT (SELECT COALESCE(SUM(COALESCE(reported_revenue, 0)), 0) FROM reported_revenue) AS m,
           (SELECT COALESCE(SUM(COALESCE(actual_revenue, 0)), 0) FROM finance_invoices) AS fin
), c AS (
    SELECT *, CAST(ROUND((m - fin) * 100) AS HUGEINT) AS vc, CAST(ROUND(fin * 100) AS HUGEINT) AS fc FROM t
)
SELECT CAST(m AS DECIMAL(38, 2)) AS marketing_total,
       CAST(fin AS DECIMAL(38, 2)) AS finance_total,
       CAST(m - fin AS DECIMAL(38, 2)) AS variance,
       CASE WHEN fc <> 0 THEN CAST(sign(vc) * sign(fc) * ((abs(vc) * 20000 + abs(fc)) // (2 * abs(fc))) AS DOUBLE) / 100 END
           AS pct_of_finance,
       CASE WHEN m > fin THEN 'Over-reported' WHEN m < fin THEN 'Under-reported' ELSE 'Matched' END AS direction
FROM c
