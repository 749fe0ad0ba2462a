-- Reported rows repeated with the same date, channel and amount.
SELECT report_date AS date, channel, reported_revenue AS revenue, COUNT(*) AS duplicate_count,
       CAST(reported_revenue * (COUNT(*) - 1) AS DECIMAL(38, 2)) AS over_counted_amount,
       'DUPLICATE_ENTRY' AS issue_type
FROM reported_revenue
WHERE reported_revenue IS NOT NULL
GROUP BY report_date, channel, reported_revenue
HAVING COUNT(*) > 1
ORDER BY date, channel, revenue
