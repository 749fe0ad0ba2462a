-- Flag feed rolled up per flag type.
WITH ev AS (
    SELECT event_id, ingested_at, user_id, channel,
           CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(event_time, '%Y-%m-%d')) END AS ts,
           lower(regexp_replace(event_type, '^\s+|\s+$', '', 'g')) AS event_type
    FROM funnel_events
), v AS (
    SELECT event_id, ts, CAST(ts AS DATE) AS date, user_id, event_type, channel
    FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn
          FROM ev WHERE ts IS NOT NULL)
    WHERE rn = 1
), r AS (
    SELECT report_date AS date, SUM(COALESCE(reported_revenue, 0)) AS m,
           string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channels
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date
), f AS (
    SELECT invoice_date AS date, SUM(COALESCE(actual_revenue, 0)) AS fin
    FROM finance_invoices WHERE invoice_date IS NOT NULL GROUP BY invoice_date
), j AS (
    SELECT COALESCE(r.date, f.date) AS date, COALESCE(r.m, 0) AS m, COALESCE(f.fin, 0) AS fin, r.channels
    FROM r FULL OUTER JOIN f ON r.date = f.date
), rd AS (
    SELECT report_date AS date, channel, SUM(COALESCE(reported_revenue, 0)) AS rev
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date, channel
), flags AS (
    SELECT date, channel AS entity, 'Missing Finance Record' AS flag_type, CAST(rev AS DECIMAL(38, 2)) AS amount,
           'Reported revenue with no invoice on that date' AS description, 'HIGH' AS severity, 1 AS priority_order
    FROM rd WHERE date NOT IN (SELECT invoice_date FROM finance_invoices WHERE invoice_date IS NOT NULL)
    UNION ALL
    SELECT date, channels, 'Large Variance', CAST(abs(m - fin) AS DECIMAL(38, 2)),
           'Reported and invoiced revenue differ by more than 30% of finance', 'MEDIUM', 2
    FROM j WHERE fin > 0 AND abs(m - fin) > 0.3 * fin
    UNION ALL
    SELECT MIN(date), user_id, 'Duplicate Conversion', CAST(COUNT(*) - 1 AS DECIMAL(38, 2)),
           'Extra checkouts by one user', 'LOW', 3
    FROM v WHERE event_type = 'checkout' AND user_id IS NOT NULL GROUP BY user_id HAVING COUNT(*) > 1
    UNION ALL
    SELECT date, channel, 'Revenue Without Spend', CAST(rev AS DECIMAL(38, 2)),
           'Reported revenue on a day and channel without spend', 'MEDIUM', 2
    FROM rd WHERE NOT EXISTS (SELECT 1 FROM ad_spend s WHERE s.date = rd.date AND s.channel = rd.channel)
)
SELECT flag_type, COUNT(*) AS flag_count, CAST(SUM(amount) AS DECIMAL(38, 2)) AS total_amount_flagged,
       arg_min(severity, priority_order) AS max_severity
FROM flags GROUP BY flag_type ORDER BY MIN(priority_order), flag_type
