-- Violations of the declared table constraints.
SELECT table_name, rule, column_name, CAST(violations AS BIGINT) AS violations FROM (
SELECT 'ad_spend' AS table_name, 'not_null' AS rule, 'date' AS column_name, COUNT(*) FILTER (WHERE date IS NULL) AS violations FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'not_null' AS rule, 'channel' AS column_name, COUNT(*) FILTER (WHERE channel IS NULL) AS violations FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'not_null' AS rule, 'campaign_id' AS column_name, COUNT(*) FILTER (WHERE campaign_id IS NULL) AS violations FROM ad_spend
UNION ALL
SELECT 'ad_spend' AS table_name, 'not_null' AS rule, 'spend' AS column_name, COUNT(*) FILTER (WHERE spend IS NULL) AS violations FROM ad_spend
UNION ALL
SELECT 'ad_spend', 'max_length_50', 'channel', COUNT(*) FILTER (WHERE length(channel) > 50) FROM ad_spend
UNION ALL
SELECT 'ad_spend', 'max_length_50', 'campaign_id', COUNT(*) FILTER (WHERE length(campaign_id) > 50) FROM ad_spend
UNION ALL
SELECT 'ad_spend', 'unique_key', 'date,campaign_id', (SELECT COUNT(*) FROM ad_spend WHERE date IS NOT NULL AND campaign_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT date, campaign_id FROM ad_spend WHERE date IS NOT NULL AND campaign_id IS NOT NULL))
UNION ALL
SELECT 'funnel_events' AS table_name, 'not_null' AS rule, 'event_id' AS column_name, COUNT(*) FILTER (WHERE event_id IS NULL) AS violations FROM funnel_events
UNION ALL
SELECT 'funnel_events' AS table_name, 'not_null' AS rule, 'event_time' AS column_name, COUNT(*) FILTER (WHERE event_time IS NULL) AS violations FROM funnel_events
UNION ALL
SELECT 'funnel_events' AS table_name, 'not_null' AS rule, 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL) AS violations FROM funnel_events
UNION ALL
SELECT 'funnel_events' AS table_name, 'not_null' AS rule, 'event_type' AS column_name, COUNT(*) FILTER (WHERE event_type IS NULL) AS violations FROM funnel_events
UNION ALL
SELECT 'funnel_events', 'max_length_50', 'user_id', COUNT(*) FILTER (WHERE length(user_id) > 50) FROM funnel_events
UNION ALL
SELECT 'funnel_events', 'max_length_50', 'event_type', COUNT(*) FILTER (WHERE length(event_type) > 50) FROM funnel_events
UNION ALL
SELECT 'funnel_events', 'max_length_50', 'campaign_id', COUNT(*) FILTER (WHERE length(campaign_id) > 50) FROM funnel_events
UNION ALL
SELECT 'funnel_events', 'unique_key', 'event_id', (SELECT COUNT(*) FROM funnel_events WHERE event_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT event_id FROM funnel_events WHERE event_id IS NOT NULL))
UNION ALL
SELECT 'reported_revenue' AS table_name, 'not_null' AS rule, 'report_date' AS column_name, COUNT(*) FILTER (WHERE report_date IS NULL) AS violations FROM reported_revenue
UNION ALL
SELECT 'reported_revenue' AS table_name, 'not_null' AS rule, 'channel' AS column_name, COUNT(*) FILTER (WHERE channel IS NULL) AS violations FROM reported_revenue
UNION ALL
SELECT 'reported_revenue' AS table_name, 'not_null' AS rule, 'reported_revenue' AS column_name, COUNT(*) FILTER (WHERE reported_revenue IS NULL) AS violations FROM reported_revenue
UNION ALL
SELECT 'reported_revenue', 'max_length_50', 'channel', COUNT(*) FILTER (WHERE length(channel) > 50) FROM reported_revenue
UNION ALL
SELECT 'reported_revenue', 'max_length_50', 'campaign_id', COUNT(*) FILTER (WHERE length(campaign_id) > 50) FROM reported_revenue
UNION ALL
SELECT 'finance_invoices' AS table_name, 'not_null' AS rule, 'invoice_date' AS column_name, COUNT(*) FILTER (WHERE invoice_date IS NULL) AS violations FROM finance_invoices
UNION ALL
SELECT 'finance_invoices' AS table_name, 'not_null' AS rule, 'product_id' AS column_name, COUNT(*) FILTER (WHERE product_id IS NULL) AS violations FROM finance_invoices
UNION ALL
SELECT 'finance_invoices' AS table_name, 'not_null' AS rule, 'actual_revenue' AS column_name, COUNT(*) FILTER (WHERE actual_revenue IS NULL) AS violations FROM finance_invoices
UNION ALL
SELECT 'finance_invoices', 'max_length_50', 'product_id', COUNT(*) FILTER (WHERE length(product_id) > 50) FROM finance_invoices
UNION ALL
SELECT 'finance_invoices', 'unique_key', 'invoice_id', (SELECT COUNT(*) FROM finance_invoices WHERE invoice_id IS NOT NULL) - (SELECT COUNT(*) FROM (SELECT DISTINCT invoice_id FROM finance_invoices WHERE invoice_id IS NOT NULL))
)
