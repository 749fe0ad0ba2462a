-- Users with duplicate reported rows, no invoice, or both.
WITH r AS (
    SELECT user_id, channel, SUM(COALESCE(reported_revenue, 0)) AS amt, COUNT(*) AS n
    FROM reported_revenue WHERE user_id IS NOT NULL GROUP BY user_id, channel
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY amt DESC, channel) AS rn FROM r
), ru AS (
    SELECT user_id, SUM(amt) AS rep, SUM(n) AS rows_r, MAX(CASE WHEN rn = 1 THEN channel END) AS channel
    FROM ranked GROUP BY user_id
), fu AS (
    SELECT user_id, SUM(COALESCE(actual_revenue, 0)) AS act, COUNT(*) AS rows_f
    FROM finance_invoices WHERE user_id IS NOT NULL GROUP BY user_id
), u AS (
    SELECT ru.user_id, ru.channel, rep - COALESCE(act, 0) AS variance, rows_r > 1 AS dup, fu.user_id IS NULL AS missing
    FROM ru LEFT JOIN fu ON ru.user_id = fu.user_id
)
SELECT user_id, channel,
       CASE WHEN dup AND missing THEN 'Duplicate + Missing Invoice' WHEN missing THEN 'Missing Invoice' ELSE 'Duplicate' END AS issue_type,
       CASE WHEN dup AND missing THEN 'CRITICAL' WHEN variance >= 400 THEN 'HIGH' WHEN variance >= 250 THEN 'MEDIUM' ELSE 'LOW' END AS severity,
       CAST(variance AS DECIMAL(38, 2)) AS variance
FROM u WHERE dup OR missing
