-- Claims made and not yet paid, per channel and day: every day looks at all claims afresh.
WITH paid AS (
    SELECT txn_id, MIN(invoice_date) AS paid_on FROM finance_invoices WHERE payment_status = 'paid' GROUP BY txn_id
), claims AS (
    SELECT r.channel, r.report_date AS made, COALESCE(r.reported_revenue, 0) AS amount,
           CASE WHEN p.paid_on IS NOT NULL THEN GREATEST(p.paid_on, r.report_date) END AS settled_on
    FROM reported_revenue r LEFT JOIN paid p ON p.txn_id = r.txn_id
), days AS (
    SELECT CAST(unnest(generate_series(MIN(made), MAX(made), INTERVAL 1 DAY)) AS DATE) AS day FROM claims
), g AS (
    SELECT d.day, c.channel,
           SUM(amount) FILTER (WHERE made < d.day AND (settled_on IS NULL OR settled_on >= d.day)) AS opening,
           SUM(amount) FILTER (WHERE made = d.day) AS claimed, SUM(amount) FILTER (WHERE settled_on = d.day) AS settled,
           SUM(amount) FILTER (WHERE made <= d.day AND (settled_on IS NULL OR settled_on > d.day)) AS closing,
           COUNT(*) FILTER (WHERE made <= d.day AND (settled_on IS NULL OR settled_on > d.day)) AS n,
           SUM(amount) FILTER (WHERE d.day - made BETWEEN 0 AND 30 AND (settled_on IS NULL OR settled_on > d.day)) AS a0,
           SUM(amount) FILTER (WHERE d.day - made BETWEEN 31 AND 60 AND (settled_on IS NULL OR settled_on > d.day)) AS a1,
           SUM(amount) FILTER (WHERE d.day - made BETWEEN 61 AND 90 AND (settled_on IS NULL OR settled_on > d.day)) AS a2,
           SUM(amount) FILTER (WHERE d.day - made > 90 AND (settled_on IS NULL OR settled_on > d.day)) AS a3
    FROM days d CROSS JOIN claims c GROUP BY d.day, c.channel
)
SELECT day AS close_date, channel, COALESCE(opening, 0) AS opening, COALESCE(claimed, 0) AS claimed, COALESCE(settled, 0) AS settled,
       COALESCE(closing, 0) AS closing, n AS open_claims, COALESCE(a0, 0) AS age_0_30, COALESCE(a1, 0) AS age_31_60,
       COALESCE(a2, 0) AS age_61_90, COALESCE(a3, 0) AS age_over_90
FROM g
