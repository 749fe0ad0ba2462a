-- Reported ROAS per channel with a status, plus aggregate rows.
WITH sp AS (SELECT channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY channel), rp AS (SELECT channel, SUM(COALESCE(reported_revenue, 0)) AS m FROM reported_revenue GROUP BY channel), ft AS (SELECT COALESCE(SUM(COALESCE(actual_revenue, 0)), 0) AS fin FROM finance_invoices), per AS (
    SELECT sp.channel, sp.s, COALESCE(rp.m, 0) AS m FROM sp LEFT JOIN rp ON sp.channel = rp.channel
), tot AS (
    SELECT COALESCE(SUM(s), 0) AS s, COALESCE(SUM(m), 0) AS m FROM per
)
SELECT 'BY_CAMPAIGN' AS analysis_level, channel, CAST(s AS DECIMAL(38, 2)) AS total_spend,
       CAST(m AS DECIMAL(38, 2)) AS marketing_revenue, CASE WHEN (CAST(ROUND((s) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((m) * 100) AS HUGEINT)) * sign(CAST(ROUND((s) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((m) * 100) AS HUGEINT)) * 100) * 2 + abs(CAST(ROUND((s) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((s) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END AS marketing_roas,
       CASE WHEN (s > 0 AND m >= 2 * s) OR (s < 0 AND m <= 2 * s) THEN 'Profitable' WHEN (s > 0 AND m >= 1 * s) OR (s < 0 AND m <= 1 * s) THEN 'Break-even' ELSE 'Losing' END AS roas_status
FROM per
UNION ALL
SELECT 'AGGREGATE', 'ALL_CAMPAIGNS', CAST(s AS DECIMAL(38, 2)), CAST(m AS DECIMAL(38, 2)),
       CASE WHEN (CAST(ROUND((s) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((m) * 100) AS HUGEINT)) * sign(CAST(ROUND((s) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((m) * 100) AS HUGEINT)) * 100) * 2 + abs(CAST(ROUND((s) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((s) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END, 'Marketing Reported'
FROM tot
UNION ALL
SELECT 'AGGREGATE', 'FINANCE_ACTUAL', CAST(s AS DECIMAL(38, 2)), CAST(fin AS DECIMAL(38, 2)),
       CASE WHEN (CAST(ROUND((s) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((fin) * 100) AS HUGEINT)) * sign(CAST(ROUND((s) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((fin) * 100) AS HUGEINT)) * 100) * 2 + abs(CAST(ROUND((s) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((s) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END, 'Finance Verified'
FROM tot, ft
