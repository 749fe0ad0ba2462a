-- Daily channel spend above the pooled mean plus two sample deviations.
WITH sd AS (
    SELECT date, channel, SUM(COALESCE(spend, 0)) AS s
    FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
), st AS (SELECT AVG(s) AS mu, stddev_samp(s) AS sigma FROM sd)
SELECT date, channel, CAST(s AS DECIMAL(38, 2)) AS spend, 'High' AS severity
FROM sd, st
WHERE CAST(s AS DOUBLE) > CAST(mu AS DOUBLE) + 2 * sigma
ORDER BY date, channel
