-- Reported rows joined to paid invoices through the transaction reference.
SELECT r.report_date, r.channel, r.campaign_id, r.user_id, r.txn_id, r.reported_revenue, f.actual_revenue
FROM reported_revenue r
JOIN finance_invoices f ON r.txn_id = f.txn_id
WHERE f.payment_status = 'paid' AND r.txn_id IS NOT NULL
