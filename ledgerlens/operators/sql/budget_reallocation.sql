-- Projected finance revenue under the planned spend change.
WITH sp AS (SELECT channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY channel), rp AS (SELECT channel, SUM(COALESCE(reported_revenue, 0)) AS m FROM reported_revenue GROUP BY channel), uc AS (
    SELECT user_id, channel, SUM(COALESCE(reported_revenue, 0)) AS amt
    FROM reported_revenue WHERE user_id IS NOT NULL GROUP BY user_id, channel
), ut AS (
    SELECT *, SUM(amt) OVER (PARTITION BY user_id) AS ut, COUNT(*) OVER (PARTITION BY user_id) AS un FROM uc
), fu AS (
    SELECT user_id, SUM(COALESCE(actual_revenue, 0)) AS act FROM finance_invoices WHERE user_id IS NOT NULL GROUP BY user_id
), alloc AS (
    SELECT ut.channel,
           SUM(CAST(fu.act AS DOUBLE) * CASE WHEN ut.ut <> 0 THEN CASE WHEN (CAST(ROUND((ut.ut) * 100) AS HUGEINT)) <> 0 THEN CAST(CAST(ROUND((ut.amt) * 100) AS HUGEINT) AS DOUBLE) / CAST(CAST(ROUND((ut.ut) * 100) AS HUGEINT) AS DOUBLE) END
                                             ELSE 1.0 / ut.un END) AS act
    FROM ut JOIN fu ON ut.user_id = fu.user_id GROUP BY ut.channel
    UNION ALL
    SELECT NULL, CAST(SUM(a) AS DOUBLE) FROM (
        SELECT act AS a FROM fu WHERE user_id NOT IN (SELECT user_id FROM uc)
        UNION ALL
        SELECT COALESCE(actual_revenue, 0) FROM finance_invoices WHERE user_id IS NULL
    ) HAVING COUNT(*) > 0
), um AS (
    SELECT c.channel, COALESCE(sp.s, 0) AS s, COALESCE(rp.m, 0) AS m, COALESCE(alloc.act, 0.0) AS act
    FROM (SELECT channel FROM sp UNION SELECT channel FROM rp UNION SELECT channel FROM alloc) c
    LEFT JOIN sp ON c.channel = sp.channel LEFT JOIN rp ON c.channel = rp.channel
    LEFT JOIN alloc ON c.channel IS NOT DISTINCT FROM alloc.channel
), b AS (
    SELECT COALESCE(um.channel, p.channel) AS channel, COALESCE(um.s, 0) AS s,
           COALESCE(um.s, 0) + COALESCE(p.spend_delta, 0) AS ns,
           CASE WHEN um.s <> 0 THEN um.act / CAST(um.s AS DOUBLE) END AS froas,
           COALESCE(um.act, 0.0) AS act
    FROM (SELECT * FROM um WHERE channel IS NOT NULL) um FULL OUTER JOIN budget_plan p ON um.channel = p.channel
), rowsx AS (
    SELECT channel, s, ns, froas, CAST(ns AS DOUBLE) * froas AS proj, CAST(ns AS DOUBLE) * froas - act AS uplift FROM b
)
SELECT channel, CAST(s AS DECIMAL(38, 2)) AS spend, CAST(ns AS DECIMAL(38, 2)) AS new_spend,
       froas AS finance_roas, proj AS projected_revenue, uplift
FROM rowsx
UNION ALL
SELECT 'TOTAL', CAST(SUM(s) AS DECIMAL(38, 2)), CAST(SUM(ns) AS DECIMAL(38, 2)), NULL, SUM(proj), SUM(uplift) FROM rowsx
