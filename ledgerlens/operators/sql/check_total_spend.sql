-- Total dated spend with a plausibility verdict.
WITH t AS (SELECT COALESCE(SUM(COALESCE(spend, 0)), 0) AS s FROM ad_spend WHERE date IS NOT NULL)
SELECT CAST(s AS DECIMAL(38, 2)) AS total_spend, CASE WHEN s > 0 AND s < 1000000 THEN 'PASS' ELSE 'REVIEW' END AS status FROM t
