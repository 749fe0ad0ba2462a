-- Every value that is no usable date, per ledger, with its reason and frequency.
WITH v AS (
    SELECT 'ad_spend' AS table_name, 'date' AS column_name, CAST(date AS VARCHAR) AS raw_value FROM ad_spend
    UNION ALL SELECT 'funnel_events', 'event_time', event_time FROM funnel_events
    UNION ALL SELECT 'reported_revenue', 'report_date', CAST(report_date AS VARCHAR) FROM reported_revenue
    UNION ALL SELECT 'finance_invoices', 'invoice_date', CAST(invoice_date AS VARCHAR) FROM finance_invoices
    UNION ALL SELECT 'signup_events', 'event_date', event_date FROM signup_events
)
SELECT table_name, column_name, raw_value, CASE WHEN COALESCE(raw_value, '') = '' THEN 'missing' ELSE 'unparseable' END AS reason, COUNT(*) AS row_count
FROM v
WHERE NOT COALESCE(regexp_full_match(raw_value, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                   AND COALESCE(try_strptime(raw_value, '%Y-%m-%d %H:%M:%S'), try_strptime(raw_value, '%Y-%m-%d')) IS NOT NULL, FALSE)
GROUP BY ALL
