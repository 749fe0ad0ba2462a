-- Every calendar day from the first to the last dated spend row.
SELECT CAST(d AS DATE) AS date
FROM (SELECT MIN(date) AS lo, MAX(date) AS hi FROM ad_spend WHERE date IS NOT NULL) b,
     generate_series(CAST(b.lo AS TIMESTAMP), CAST(b.hi AS TIMESTAMP), INTERVAL 1 DAY) AS g(d)
WHERE b.lo IS NOT NULL
ORDER BY date
