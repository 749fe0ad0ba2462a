-- Reported daily channel revenue without a spend row for that date and channel.
WITH rd AS (
    SELECT report_date AS date, channel, SUM(COALESCE(reported_revenue, 0)) AS rev, COUNT(*) AS n
    FROM reported_revenue WHERE report_date IS NOT NULL GROUP BY report_date, channel
)
SELECT date, channel AS entity, CAST(rev AS DECIMAL(38, 2)) AS amount
FROM rd
WHERE NOT EXISTS (SELECT 1 FROM ad_spend s WHERE s.date = rd.date AND s.channel = rd.channel)
