-- Per channel spend statistics over dated raw rows.
SELECT channel, CAST(SUM(COALESCE(spend, 0)) AS DECIMAL(38, 2)) AS total_spend, COUNT(*) AS record_count,
       CASE WHEN CAST(COUNT(spend) AS HUGEINT) <> 0 THEN CAST(CAST(sign(CAST(ROUND((SUM(spend)) * 100) AS HUGEINT)) * ((abs(CAST(ROUND((SUM(spend)) * 100) AS HUGEINT)) * 2 + CAST(COUNT(spend) AS HUGEINT)) // (2 * CAST(COUNT(spend) AS HUGEINT))) AS DECIMAL(38, 2)) * 0.01 AS DECIMAL(38, 2)) END AS avg_daily_spend,
       MIN(spend) AS min_spend, MAX(spend) AS max_spend,
       CASE WHEN COUNT(*) FILTER (WHERE spend < 0) > 0 THEN 'FAIL' ELSE 'PASS' END AS status
FROM ad_spend WHERE date IS NOT NULL GROUP BY channel
