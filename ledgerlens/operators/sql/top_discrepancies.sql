-- The ten users whose reported revenue most exceeds their invoiced revenue.
WITH pc AS (
    SELECT user_id, channel, SUM(COALESCE(reported_revenue, 0)) AS amt
    FROM reported_revenue WHERE user_id IS NOT NULL GROUP BY user_id, channel
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY amt DESC, channel) AS rn FROM pc
), r AS (
    SELECT user_id, SUM(amt) AS rep, MAX(CASE WHEN rn = 1 THEN channel END) AS channel
    FROM ranked GROUP BY user_id
), f AS (
    SELECT user_id, SUM(COALESCE(actual_revenue, 0)) AS act
    FROM finance_invoices WHERE user_id IS NOT NULL GROUP BY user_id
), u AS (
    SELECT COALESCE(r.user_id, f.user_id) AS user_id, r.channel,
           COALESCE(rep, 0) AS rep, COALESCE(act, 0) AS act
    FROM r FULL OUTER JOIN f ON r.user_id = f.user_id
)
SELECT user_id, channel,
       CAST(rep AS DECIMAL(38, 2)) AS reported_revenue,
       CAST(act AS DECIMAL(38, 2)) AS actual_revenue,
       CAST(rep - act AS DECIMAL(38, 2)) AS variance
FROM u
WHERE rep - act > 0
ORDER BY rep - act DESC, user_id
LIMIT 10
