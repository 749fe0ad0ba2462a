-- Per channel daily spend with running total, 7-row mean and daily change.
WITH sd AS (
    SELECT date, channel, SUM(COALESCE(spend, 0)) AS s
    FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
), w AS (
    SELECT date, channel, s,
           SUM(s) OVER (PARTITION BY channel ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
           SUM(s) OVER (PARTITION BY channel ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s7,
           COUNT(*) OVER (PARTITION BY channel ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS n7,
           LAG(s) OVER (PARTITION BY channel ORDER BY date) AS prev
    FROM sd
)
SELECT date AS spend_date, channel,
       CAST(s AS DECIMAL(38, 2)) AS daily_spend,
       CAST(cum AS DECIMAL(38, 2)) AS cumulative_spend,
       CASE WHEN CAST(n7 AS HUGEINT) <> 0 THEN CAST(CAST(sign((CAST(ROUND((s7) * 100) AS HUGEINT))) * ((abs((CAST(ROUND((s7) * 100) AS HUGEINT))) * 2 + CAST(n7 AS HUGEINT)) // (2 * CAST(n7 AS HUGEINT))) AS DECIMAL(38, 2)) * 0.01 AS DECIMAL(38, 2)) END AS spend_7day_ma,
       CAST(s - prev AS DECIMAL(38, 2)) AS daily_change,
       CASE WHEN CAST(ROUND((prev) * 100) AS HUGEINT) <> 0 THEN CAST(sign((CAST(ROUND((s - prev) * 100) AS HUGEINT) * 10000)) * sign(CAST(ROUND((prev) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((s - prev) * 100) AS HUGEINT) * 10000)) * 2 + abs(CAST(ROUND((prev) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((prev) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END AS daily_change_pct,
       CAST(dayofweek(date) AS INTEGER) AS day_of_week,
       dayname(date) AS day_name,
       CAST(weekofyear(date) AS INTEGER) AS week_number
FROM w
ORDER BY channel, date
