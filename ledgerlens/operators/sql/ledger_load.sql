-- Rows read, loaded, quarantined and dropped per ledger.
WITH ev AS (
    SELECT event_id, CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?') THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'), try_strptime(event_time, '%Y-%m-%d')) END AS ts FROM funnel_events
)
SELECT 'ad_spend' AS table_name, COUNT(*) AS rows_read, COUNT(*) FILTER (WHERE date IS NOT NULL) AS rows_loaded,
       COUNT(*) FILTER (WHERE date IS NULL) AS rows_quarantined, CAST(0 AS BIGINT) AS rows_dropped FROM ad_spend
UNION ALL
SELECT 'funnel_events', COUNT(*), COUNT(DISTINCT event_id) FILTER (WHERE ts IS NOT NULL),
       COUNT(*) FILTER (WHERE ts IS NULL),
       COUNT(*) FILTER (WHERE ts IS NOT NULL) - COUNT(DISTINCT event_id) FILTER (WHERE ts IS NOT NULL) FROM ev
UNION ALL
SELECT 'reported_revenue', COUNT(*), COUNT(*) FILTER (WHERE report_date IS NOT NULL),
       COUNT(*) FILTER (WHERE report_date IS NULL), 0 FROM reported_revenue
UNION ALL
SELECT 'finance_invoices', COUNT(*), COUNT(*) FILTER (WHERE invoice_date IS NOT NULL),
       COUNT(*) FILTER (WHERE invoice_date IS NULL), 0 FROM finance_invoices
