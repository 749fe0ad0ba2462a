-- Channels with spend but no reported row.
WITH m AS (
    SELECT COUNT(*) AS n FROM (SELECT DISTINCT channel FROM ad_spend WHERE channel IS NOT NULL
                               EXCEPT SELECT DISTINCT channel FROM reported_revenue WHERE channel IS NOT NULL)
)
SELECT n AS missing_channels, CASE WHEN n = 0 THEN 'PASS' ELSE 'WARNING' END AS status FROM m
