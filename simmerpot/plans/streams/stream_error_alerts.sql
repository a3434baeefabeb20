SELECT
    site,
    date_trunc('hour', fetched_at AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS window_start,
    count(*) AS update_count,
    count(*) - count(cook_minutes) AS error_count,
    error_count >= 3 AND error_count > update_count / 2 AS is_alert
FROM timed_updates
WHERE is_deleted IS NOT true AND fetched_at IS NOT NULL
GROUP BY site, window_start
