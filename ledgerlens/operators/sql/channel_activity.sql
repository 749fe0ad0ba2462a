-- Lifetime rollups of daily spend and daily reported revenue per channel.
WITH sd AS (
    SELECT date, channel, SUM(COALESCE(spend, 0)) AS s
    FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
), rd AS (
    SELECT report_date AS date, channel, SUM(COALESCE(reported_revenue, 0)) AS rev, COUNT(*) AS n
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date, channel
), u AS (
    SELECT 'spend' AS ledger, channel, SUM(s) AS total, COUNT(*) AS days, MIN(date) AS lo, MAX(date) AS hi
    FROM sd GROUP BY channel
    UNION ALL
    SELECT 'reported', channel, SUM(rev), COUNT(*), MIN(date), MAX(date) FROM rd GROUP BY channel
)
SELECT ledger, channel, CAST(total AS DECIMAL(38, 2)) AS total, days AS active_days,
       CASE WHEN CAST(days AS HUGEINT) <> 0 THEN CAST(CAST(sign((CAST(ROUND((total) * 100) AS HUGEINT))) * ((abs((CAST(ROUND((total) * 100) AS HUGEINT))) * 2 + CAST(days AS HUGEINT)) // (2 * CAST(days AS HUGEINT))) AS DECIMAL(38, 2)) * 0.01 AS DECIMAL(38, 2)) END AS avg_daily, lo AS first_date, hi AS last_date
FROM u
