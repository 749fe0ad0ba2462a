-- How late valid events land, per event date.
WITH ev AS (
    SELECT event_id, ingested_at,
           CASE WHEN regexp_full_match(event_time, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN COALESCE(try_strptime(event_time, '%Y-%m-%d %H:%M:%S'),
                              try_strptime(event_time, '%Y-%m-%d')) END AS day_ts,
           length(event_time) = 10 AS date_only
    FROM funnel_events
), v AS (
    SELECT day_ts, date_only, ingested_at, CASE WHEN NOT date_only THEN day_ts END AS ts FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ingested_at) AS rn FROM ev WHERE day_ts IS NOT NULL
    ) WHERE rn = 1
)
SELECT CAST(day_ts AS DATE) AS event_date, COUNT(*) AS events,
       COUNT(*) FILTER (WHERE date_only) AS date_only,
       COUNT(*) FILTER (WHERE ingested_at > ts + INTERVAL 1 HOUR) AS late_1h,
       COUNT(*) FILTER (WHERE ingested_at > ts + INTERVAL 1 DAY) AS late_1d,
       COUNT(*) FILTER (WHERE ingested_at > ts + INTERVAL 7 DAY) AS late_7d,
       COUNT(*) FILTER (WHERE ingested_at > ts + INTERVAL 30 DAY) AS late_30d,
       MAX(epoch_us(ingested_at) - epoch_us(ts)) / 3.6e9 AS max_lag_hours
FROM v GROUP BY CAST(day_ts AS DATE) ORDER BY event_date
