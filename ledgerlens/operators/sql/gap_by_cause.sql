-- The gap between reported and invoiced revenue by cause, every row under exactly one.
WITH r AS (
    SELECT *, row_number() OVER (PARTITION BY report_date, channel, campaign_id, user_id, txn_id, reported_revenue) AS nth
    FROM reported_revenue
), claimed AS (
    SELECT txn_id, SUM(COALESCE(reported_revenue, 0)) AS amount, MIN(report_date) AS first_day
    FROM r WHERE txn_id IS NOT NULL AND nth = 1 GROUP BY txn_id
), billed AS (
    SELECT txn_id, SUM(COALESCE(actual_revenue, 0)) AS amount FROM finance_invoices WHERE txn_id IS NOT NULL GROUP BY txn_id
), orders AS (
    SELECT COALESCE(c.txn_id, b.txn_id) AS txn_id,
           CASE WHEN c.txn_id IS NULL THEN 'UNCLAIMED'
                WHEN b.txn_id IS NULL AND c.first_day > (SELECT MAX(invoice_date) FROM finance_invoices) THEN 'AFTER_CLOSE'
                WHEN b.txn_id IS NULL THEN 'NOT_INVOICED'
                WHEN c.amount = b.amount THEN 'MATCHED'
                WHEN b.amount = 0 THEN 'ZERO_INVOICED'
                WHEN c.amount > b.amount THEN 'OVERSTATED' ELSE 'UNDERSTATED' END AS cause
    FROM claimed c FULL JOIN billed b ON c.txn_id = b.txn_id
), rows_of_both AS (
    SELECT CASE WHEN r.txn_id IS NULL THEN 'NO_REFERENCE' WHEN nth > 1 THEN 'DUPLICATE_CLAIM' ELSE o.cause END AS cause,
           1 AS rr, 0 AS ir, COALESCE(reported_revenue, 0) AS rep, 0 AS inv
    FROM r LEFT JOIN orders o ON r.txn_id = o.txn_id
    UNION ALL
    SELECT COALESCE(o.cause, 'NO_REFERENCE'), 0, 1, 0, COALESCE(actual_revenue, 0)
    FROM finance_invoices f LEFT JOIN orders o ON f.txn_id = o.txn_id
)
SELECT cause, SUM(rr) AS reported_rows, SUM(ir) AS invoice_rows, SUM(rep) AS reported, SUM(inv) AS invoiced, SUM(rep) - SUM(inv) AS gap,
       CASE WHEN (SELECT SUM(reported_revenue) FROM reported_revenue) <> 0
            THEN 100 * CAST(SUM(rep) - SUM(inv) AS DOUBLE) / (SELECT CAST(SUM(reported_revenue) AS DOUBLE) FROM reported_revenue) END AS gap_pct
FROM rows_of_both GROUP BY cause
