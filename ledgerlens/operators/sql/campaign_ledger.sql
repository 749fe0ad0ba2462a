-- Spend, claims and paid invoices per date, channel and campaign, each ledger in full.
WITH claims AS (
    SELECT report_date AS date, channel, campaign_id, txn_id, COALESCE(reported_revenue, 0) AS amount,
           SUM(COALESCE(reported_revenue, 0)) OVER (PARTITION BY txn_id) AS order_amount, COUNT(*) OVER (PARTITION BY txn_id) AS order_n
    FROM reported_revenue
), paid AS (
    SELECT txn_id, invoice_date, actual_revenue, txn_id IS NOT NULL AND txn_id IN (SELECT txn_id FROM claims WHERE txn_id IS NOT NULL) AS linked
    FROM finance_invoices WHERE payment_status = 'paid'
), sides AS (
    SELECT date, channel, campaign_id, COALESCE(spend, 0) AS spend, 0 AS claimed, 0.0::DOUBLE AS paid FROM ad_spend
    UNION ALL SELECT date, channel, campaign_id, 0, amount, 0 FROM claims
    UNION ALL
    SELECT c.date, c.channel, c.campaign_id, 0, 0,
           CAST(p.total AS DOUBLE) * CASE WHEN order_amount <> 0 THEN CAST(amount AS DOUBLE) / CAST(order_amount AS DOUBLE) ELSE 1.0::DOUBLE / order_n END
    FROM claims c JOIN (SELECT txn_id, SUM(actual_revenue) AS total FROM paid WHERE linked GROUP BY txn_id) p ON p.txn_id = c.txn_id
    UNION ALL SELECT invoice_date, NULL, NULL, 0, 0, CAST(actual_revenue AS DOUBLE) FROM paid WHERE NOT linked
), g AS (
    SELECT date, channel, campaign_id, SUM(spend) AS spend, SUM(claimed) AS claimed, SUM(paid) AS paid FROM sides GROUP BY ALL
)
SELECT date, channel, campaign_id, spend, claimed, paid, paid - CAST(spend AS DOUBLE) AS profit,
       CASE WHEN spend <> 0 THEN paid / CAST(spend AS DOUBLE) END AS verified_roas
FROM g
