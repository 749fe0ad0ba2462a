-- Reported against invoiced revenue per user with the main reported channel.
WITH pc AS (
    SELECT user_id, channel, SUM(COALESCE(reported_revenue, 0)) AS amt, COUNT(*) AS n
    FROM reported_revenue WHERE user_id IS NOT NULL GROUP BY user_id, channel
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY amt DESC, channel) AS rn FROM pc
), r AS (
    SELECT user_id, SUM(amt) AS rep, SUM(n) AS rows_r,
           MAX(CASE WHEN rn = 1 THEN channel END) AS channel
    FROM ranked GROUP BY user_id
), f AS (
    SELECT user_id, SUM(COALESCE(actual_revenue, 0)) AS act, COUNT(*) AS rows_f
    FROM finance_invoices WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT COALESCE(r.user_id, f.user_id) AS user_id,
       r.channel,
       CAST(COALESCE(rep, 0) AS DECIMAL(38, 2)) AS reported_revenue,
       CAST(COALESCE(act, 0) AS DECIMAL(38, 2)) AS actual_revenue,
       CAST(COALESCE(rep, 0) - COALESCE(act, 0) AS DECIMAL(38, 2)) AS variance,
       CAST(COALESCE(rows_r, 0) AS BIGINT) AS reported_rows,
       CAST(COALESCE(rows_f, 0) AS BIGINT) AS invoice_rows
FROM r FULL OUTER JOIN f ON r.user_id = f.user_id
