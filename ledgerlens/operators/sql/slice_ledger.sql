-- Reported revenue of March 2024 credited to Social, any campaign.
SELECT *
FROM reported_revenue
WHERE report_date BETWEEN DATE '2024-03-01' AND DATE '2024-03-31'
  AND channel = 'Social'
