-- Reported daily channel revenue on dates without any invoice row.
WITH rd AS (
    SELECT report_date AS date, channel, SUM(COALESCE(reported_revenue, 0)) AS amt
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date, channel
)
SELECT date, channel,
       CAST(amt AS DECIMAL(38, 2)) AS unverified_revenue,
       'MISSING_FINANCE_RECORD' AS issue_type,
       channel || ' revenue reported on ' || CAST(date AS VARCHAR) || ' with no invoice that day' AS description,
       CASE WHEN amt > 2000 THEN 'HIGH' WHEN amt > 1000 THEN 'MEDIUM' ELSE 'LOW' END AS severity
FROM rd
WHERE date NOT IN (SELECT invoice_date FROM finance_invoices WHERE invoice_date IS NOT NULL)
ORDER BY date, amt DESC, channel
