-- Exact profile of the three money columns.
SELECT 'ad_spend' AS dataset, 'spend' AS column_name, COUNT(spend) AS count,
       CASE WHEN (CAST(COUNT(spend) AS HUGEINT) * 100) <> 0 THEN CAST(CAST(ROUND((SUM(spend)) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(COUNT(spend) AS HUGEINT) * 100 AS DOUBLE) END AS mean,
       stddev_samp(CAST(spend AS DOUBLE)) AS std, CAST(MIN(spend) AS DOUBLE) AS min,
       quantile_cont(CAST(spend AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(spend AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(spend AS DOUBLE), 0.75) AS p75, CAST(MAX(spend) AS DOUBLE) AS max
FROM ad_spend
UNION ALL
SELECT 'reported_revenue' AS dataset, 'reported_revenue' AS column_name, COUNT(reported_revenue) AS count,
       CASE WHEN (CAST(COUNT(reported_revenue) AS HUGEINT) * 100) <> 0 THEN CAST(CAST(ROUND((SUM(reported_revenue)) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(COUNT(reported_revenue) AS HUGEINT) * 100 AS DOUBLE) END AS mean,
       stddev_samp(CAST(reported_revenue AS DOUBLE)) AS std, CAST(MIN(reported_revenue) AS DOUBLE) AS min,
       quantile_cont(CAST(reported_revenue AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(reported_revenue AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(reported_revenue AS DOUBLE), 0.75) AS p75, CAST(MAX(reported_revenue) AS DOUBLE) AS max
FROM reported_revenue
UNION ALL
SELECT 'finance_invoices' AS dataset, 'actual_revenue' AS column_name, COUNT(actual_revenue) AS count,
       CASE WHEN (CAST(COUNT(actual_revenue) AS HUGEINT) * 100) <> 0 THEN CAST(CAST(ROUND((SUM(actual_revenue)) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(COUNT(actual_revenue) AS HUGEINT) * 100 AS DOUBLE) END AS mean,
       stddev_samp(CAST(actual_revenue AS DOUBLE)) AS std, CAST(MIN(actual_revenue) AS DOUBLE) AS min,
       quantile_cont(CAST(actual_revenue AS DOUBLE), 0.25) AS p25, quantile_cont(CAST(actual_revenue AS DOUBLE), 0.5) AS p50,
       quantile_cont(CAST(actual_revenue AS DOUBLE), 0.75) AS p75, CAST(MAX(actual_revenue) AS DOUBLE) AS max
FROM finance_invoices
