-- Reported ROAS counting revenue only on (date, channel) pairs with spend.
WITH sd AS (
    SELECT date, channel, SUM(COALESCE(spend, 0)) AS s FROM ad_spend WHERE date IS NOT NULL GROUP BY date, channel
), rd AS (
    SELECT report_date AS date, channel, SUM(COALESCE(reported_revenue, 0)) AS rev FROM reported_revenue GROUP BY report_date, channel
), g AS (
    SELECT sd.channel, SUM(sd.s) AS s, COALESCE(SUM(rd.rev), 0) AS m
    FROM sd LEFT JOIN rd ON sd.date = rd.date AND sd.channel = rd.channel GROUP BY sd.channel
)
SELECT channel, CAST(s AS DECIMAL(38, 2)) AS total_spend, CAST(m AS DECIMAL(38, 2)) AS marketing_revenue,
       CASE WHEN (CAST(ROUND((s) * 100) AS HUGEINT)) <> 0 THEN CAST(sign(CAST(ROUND((m) * 100) AS HUGEINT)) * sign(CAST(ROUND((s) * 100) AS HUGEINT)) * ((abs((CAST(ROUND((m) * 100) AS HUGEINT)) * 100) * 2 + abs(CAST(ROUND((s) * 100) AS HUGEINT))) // (2 * abs(CAST(ROUND((s) * 100) AS HUGEINT)))) AS DOUBLE) / 100 END AS roas,
       CASE WHEN (s > 0 AND m >= 2 * s) OR (s < 0 AND m <= 2 * s) THEN 'Profitable' WHEN (s > 0 AND m >= 1 * s) OR (s < 0 AND m <= 1 * s) THEN 'Break-even' ELSE 'Underperforming' END AS status
FROM g
