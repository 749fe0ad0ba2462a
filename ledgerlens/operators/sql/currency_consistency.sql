-- Days and channels with spend whose currency code isn't three capital letters.
WITH s AS (
    SELECT *, spend_currency IS NOT NULL AND NOT regexp_full_match(spend_currency, '[A-Z]{3}') AS bad FROM ad_spend
)
SELECT date, channel, COUNT(*) AS spend_rows, COUNT(*) FILTER (bad) AS offending_rows,
       COALESCE(SUM(spend) FILTER (bad), 0) AS offending_spend, string_agg(DISTINCT spend_currency, ', ' ORDER BY spend_currency) FILTER (bad) AS codes
FROM s GROUP BY date, channel HAVING COUNT(*) FILTER (bad) > 0
