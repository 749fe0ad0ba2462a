-- Missing values in critical columns, empty text counted as missing.
WITH c AS (
    SELECT 'ad_spend' AS table_name, 'date' AS column_name, COUNT(*) FILTER (WHERE date IS NULL) AS n, COUNT(*) AS tot FROM ad_spend
    UNION ALL
    SELECT 'ad_spend' AS table_name, 'channel' AS column_name, COUNT(*) FILTER (WHERE channel IS NULL OR channel = '') AS n, COUNT(*) AS tot FROM ad_spend
    UNION ALL
    SELECT 'ad_spend' AS table_name, 'spend' AS column_name, COUNT(*) FILTER (WHERE spend IS NULL) AS n, COUNT(*) AS tot FROM ad_spend
    UNION ALL
    SELECT 'funnel_events' AS table_name, 'user_id' AS column_name, COUNT(*) FILTER (WHERE user_id IS NULL OR user_id = '') AS n, COUNT(*) AS tot FROM funnel_events
    UNION ALL
    SELECT 'funnel_events' AS table_name, 'event_type' AS column_name, COUNT(*) FILTER (WHERE event_type IS NULL OR event_type = '') AS n, COUNT(*) AS tot FROM funnel_events
    UNION ALL
    SELECT 'reported_revenue' AS table_name, 'reported_revenue' AS column_name, COUNT(*) FILTER (WHERE reported_revenue IS NULL) AS n, COUNT(*) AS tot FROM reported_revenue
    UNION ALL
    SELECT 'finance_invoices' AS table_name, 'actual_revenue' AS column_name, COUNT(*) FILTER (WHERE actual_revenue IS NULL) AS n, COUNT(*) AS tot FROM finance_invoices
)
SELECT table_name, column_name, n AS null_count, tot AS total_rows, CASE WHEN (CAST(tot AS HUGEINT)) <> 0 THEN CAST(sign(CAST(n AS HUGEINT) * 100) * sign(CAST(tot AS HUGEINT)) * ((abs((CAST(n AS HUGEINT) * 100) * 100) * 2 + abs(CAST(tot AS HUGEINT))) // (2 * abs(CAST(tot AS HUGEINT)))) AS DOUBLE) / 100 END AS null_pct,
       CASE WHEN n = 0 THEN 'PASS' WHEN n * 100 <= tot THEN 'WARNING' ELSE 'FAIL' END AS status
FROM c
