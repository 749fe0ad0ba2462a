-- Each channel's share of dated spend.
WITH per AS (
    SELECT channel, SUM(COALESCE(spend, 0)) AS total FROM ad_spend WHERE date IS NOT NULL GROUP BY channel
), t AS (SELECT SUM(total) AS allv FROM per)
SELECT channel, CAST(total AS DECIMAL(38, 2)) AS total_spend, CASE WHEN (CAST(ROUND((allv) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((total) * 100) AS HUGEINT) * 100) * sign(CAST(ROUND((allv) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((total) * 100) AS HUGEINT) * 100) * 10) * 2 + abs(CAST(ROUND((allv) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((allv) * 100) AS HUGEINT)))) AS DOUBLE) / 10 END AS pct
FROM per, t ORDER BY total DESC, channel
