-- NULL counts and percentages per column with any NULL.
WITH m AS (
    SELECT 'ad_spend' AS dataset, 'date' AS column_name, COUNT(*) FILTER (WHERE date IS NULL) AS missing_count, COUNT(*) AS n FROM ad_spend
    UNION ALL
    SELECT 'ad_spend' AS dataset, 'channel' AS column_name, COUNT(*) FILTER (WHERE channel IS NULL) AS missing_count, COUNT(*) AS n FROM ad_spend
    UNION ALL
    SELECT 'ad_spend' AS dataset, 'campaign_id' AS column_name, COUNT(*) FILTER (WHERE campaign_id IS NULL) AS missing_count, COUNT(*) AS n FROM ad_spend
    UNION ALL
    SELECT 'ad_spend' AS dataset, 'spend' AS column_name, COUNT(*) FILTER (WHERE spend IS NULL) AS missing_count, COUNT(*) AS n FROM ad_spend
    UNION ALL
    SELECT 'ad_spend' AS dataset, 'spend_currency' AS column_name, COUNT(*) FILTER (WHERE spend_currency IS NULL) AS missing_count, COUNT(*) AS n FROM ad_spend
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'event_id' AS column_name, COUNT(*) FILTER (WHERE event_id IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'event_time' AS column_name, COUNT(*) FILTER (WHERE event_time IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'event_type' AS column_name, COUNT(*) FILTER (WHERE event_type IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'channel' AS column_name, COUNT(*) FILTER (WHERE channel IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'campaign_id' AS column_name, COUNT(*) FILTER (WHERE campaign_id IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'page_url' AS column_name, COUNT(*) FILTER (WHERE page_url IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS dataset, 'ingested_at' AS column_name, COUNT(*) FILTER (WHERE ingested_at IS NULL) AS missing_count, COUNT(*) AS n FROM funnel_events
    UNION ALL
    SELECT 'reported_revenue' AS dataset, 'report_date' AS column_name, COUNT(*) FILTER (WHERE report_date IS NULL) AS missing_count, COUNT(*) AS n FROM reported_revenue
    UNION ALL
    SELECT 'reported_revenue' AS dataset, 'channel' AS column_name, COUNT(*) FILTER (WHERE channel IS NULL) AS missing_count, COUNT(*) AS n FROM reported_revenue
    UNION ALL
    SELECT 'reported_revenue' AS dataset, 'campaign_id' AS column_name, COUNT(*) FILTER (WHERE campaign_id IS NULL) AS missing_count, COUNT(*) AS n FROM reported_revenue
    UNION ALL
    SELECT 'reported_revenue' AS dataset, 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS missing_count, COUNT(*) AS n FROM reported_revenue
    UNION ALL
    SELECT 'reported_revenue' AS dataset, 'txn_id' AS column_name, COUNT(*) FILTER (WHERE txn_id IS NULL) AS missing_count, COUNT(*) AS n FROM reported_revenue
    UNION ALL
    SELECT 'reported_revenue' AS dataset, 'reported_revenue' AS column_name, COUNT(*) FILTER (WHERE reported_revenue IS NULL) AS missing_count, COUNT(*) AS n FROM reported_revenue
    UNION ALL
    SELECT 'finance_invoices' AS dataset, 'invoice_id' AS column_name, COUNT(*) FILTER (WHERE invoice_id IS NULL) AS missing_count, COUNT(*) AS n FROM finance_invoices
    UNION ALL
    SELECT 'finance_invoices' AS dataset, 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS missing_count, COUNT(*) AS n FROM finance_invoices
    UNION ALL
    SELECT 'finance_invoices' AS dataset, 'txn_id' AS column_name, COUNT(*) FILTER (WHERE txn_id IS NULL) AS missing_count, COUNT(*) AS n FROM finance_invoices
    UNION ALL
    SELECT 'finance_invoices' AS dataset, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS missing_count, COUNT(*) AS n FROM finance_invoices
    UNION ALL
    SELECT 'finance_invoices' AS dataset, 'actual_revenue' AS column_name, COUNT(*) FILTER (WHERE actual_revenue IS NULL) AS missing_count, COUNT(*) AS n FROM finance_invoices
    UNION ALL
    SELECT 'finance_invoices' AS dataset, 'invoice_date' AS column_name, COUNT(*) FILTER (WHERE invoice_date IS NULL) AS missing_count, COUNT(*) AS n FROM finance_invoices
    UNION ALL
    SELECT 'finance_invoices' AS dataset, 'payment_status' AS column_name, COUNT(*) FILTER (WHERE payment_status IS NULL) AS missing_count, COUNT(*) AS n FROM finance_invoices
)
SELECT dataset, column_name, missing_count, CASE WHEN (CAST(n AS HUGEINT)) <> 0 THEN CAST(sign(CAST(missing_count AS HUGEINT) * 100) * sign(CAST(n AS HUGEINT)) * ((abs((CAST(missing_count AS HUGEINT) * 100) * 100) * 2 + abs(CAST(n AS HUGEINT))) // (2 * abs(CAST(n AS HUGEINT)))) AS DOUBLE) / 100 END AS missing_pct
FROM m WHERE missing_count > 0
