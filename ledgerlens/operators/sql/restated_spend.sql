-- (date, campaign) keys exported as several rows with different amounts.
SELECT date, campaign_id, string_agg(DISTINCT channel, ', ' ORDER BY channel) AS channels,
       COUNT(*) AS rows, COUNT(DISTINCT spend) AS distinct_amounts,
       MIN(spend) AS min_spend, MAX(spend) AS max_spend,
       CAST(MAX(spend) - MIN(spend) AS DECIMAL(38, 2)) AS spread,
       CAST(SUM(COALESCE(spend, 0)) AS DECIMAL(38, 2)) AS total_spend
FROM ad_spend
WHERE date IS NOT NULL AND campaign_id IS NOT NULL
GROUP BY date, campaign_id
HAVING COUNT(DISTINCT spend) > 1
ORDER BY date, campaign_id
